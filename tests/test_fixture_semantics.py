"""Hand-checked results on the four-user fixture and its edge cases."""

from __future__ import annotations

import os

import pytest

from basketlens import queries as Q
from tests import fixtures as fx


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def by_user(df, col):
    return {r["user_id"]: r[col] for r in df.collect()}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return fx.write_tables(spark, str(tmp_path_factory.mktemp("fixture_a")))


def test_survival_hazard_table(spark, base):
    got = rows(Q.survival_hazard_table(spark, base),
               "order_level", "users_alive", "churned_users", "survival_rate", "hazard_rate")
    assert got == [(1, 4, 1, 1.0, 0.25), (2, 3, 1, 0.75, 0.3333), (3, 2, 1, 0.5, 0.5),
                   (4, 1, 0, 0.25, 0.0), (5, 1, 1, 0.25, 1.0)]


def test_retention_and_observed_counts(spark, base):
    assert rows(Q.retention_curve(spark, base), "order_number", "retained_users", "retention_rate") == [
        (1, 4, 1.0), (2, 2, 0.5), (3, 2, 0.5), (4, 1, 0.25), (5, 1, 0.25)]
    assert rows(Q.survival_table(spark, base), "order_numbers", "total_users_active") == [
        (1, 4), (2, 2), (3, 2), (4, 1), (5, 1)]
    assert rows(Q.lifespan_distribution(spark, base), "maximum_orders", "total_customers") == [
        (1, 1), (2, 1), (3, 1), (5, 1)]


def test_hazard_percent_text(spark, base):
    assert rows(Q.hazard_percent(spark, base), "churn_orders", "total_users_active", "hazard_rate") == [
        (1, 4, "25.00%"), (2, 2, "50.00%"), (3, 2, "50.00%"), (5, 1, "100.00%")]


def test_funnel_counts_orders(spark, base):
    assert rows(Q.lifecycle_funnel(spark, base), "lifecycle_stage", "users") == [
        ("Order 1", 4), ("Order 2", 2), ("Order 3", 2), ("Order 4+", 2)]


def test_master_features(spark, base):
    m = {r["user_id"]: r for r in Q.user_master_features(spark, base).collect()}
    assert [m[u]["total_orders"] for u in (1, 2, 3, 4)] == [5, 2, 1, 2]
    assert [m[u]["lifespan"] for u in (1, 2, 3, 4)] == [28.0, 30.0, 0.0, 14.0]
    assert [m[u]["avg_order_gap"] for u in (1, 2, 3, 4)] == [5.6, 15.0, 0.0, 7.0]
    assert [m[u]["max_order_gap"] for u in (1, 2, 3, 4)] == [7.0, 30.0, None, 14.0]
    assert [m[u]["total_products"] for u in (1, 2, 3, 4)] == [5, 5, None, 4]
    assert [m[u]["unique_products"] for u in (1, 2, 3, 4)] == [2, 3, None, 3]
    assert [m[u]["total_order_check"] for u in (1, 2, 3, 4)] == [4, 2, None, 2]
    assert [m[u]["reorder_ratio"] for u in (1, 2, 3, 4)] == [0.6, 0.4, None, 0.25]
    assert [m[u]["unique_department"] for u in (1, 2, 3, 4)] == [2, 3, None, 3]
    assert [m[u]["churned"] for u in (1, 2, 3, 4)] == [0, 1, 0, 0]
    assert m[3]["order_frequency_rate"] is None
    assert m[1]["order_frequency_rate"] == pytest.approx(5 / 28)


def test_per_user_metrics(spark, base):
    assert by_user(Q.user_avg_gap(spark, base), "avg_gap") == {1: 7.0, 2: 30.0, 3: None, 4: 14.0}
    assert by_user(Q.user_avg_basket(spark, base), "avg_products_bought") == {1: 1.25, 2: 2.5, 4: 2.0}
    assert by_user(Q.user_recency(spark, base), "true_recency_days") == {1: 2.0, 2: 0.0, 3: 30.0, 4: 16.0}
    assert by_user(Q.user_feature_store(spark, base), "avg_order_hour") == {1: 9.2, 2: 14.0, 3: None, 4: 4.5}
    assert by_user(Q.user_lifetime_products(spark, base), "lifetime_products") == {1: 5, 2: 5, 4: 4}


def test_segments_and_favourites(spark, base):
    seg = {r["user_id"]: r["speed_segment"] for r in Q.user_segments(spark, base).collect()}
    assert seg == {1: "FAST BUYERS", 2: "SLOW BUYERS", 4: "REGULAR BUYERS"}
    fav = {r["user_id"]: (r["favourite_department"], r["purchases"])
           for r in Q.favourite_department(spark, base).collect()}
    assert fav == {1: (1, 3), 2: (1, 2), 4: (3, 2)}
    assert sorted(rows(Q.lifespan_by_speed_segment(spark, base), "speed_segment", "user_avg_lifespan_orders")) == [
        ("FAST BUYERS", 5.0), ("REGULAR BUYERS", 3.0), ("SLOW BUYERS", 1.5)]
    assert rows(Q.lifespan_by_favourite_department(spark, base), "favourite_department", "average_orders") == [
        (1, 3.5), (3, 3.0)]


def test_sequences(spark, base):
    tl = {r["order_id"]: r["cumulative_days"] for r in Q.order_timeline(spark, base).collect()}
    assert [tl[i] for i in (11, 12, 13, 14, 15)] == [None, 7.0, 14.0, 21.0, 28.0]
    prev = {r["order_id"]: r["prev_gap"] for r in Q.previous_order_gap(spark, base).collect()}
    assert [prev[i] for i in (11, 12, 13, 14, 15)] == [None, None, 7.0, 7.0, 7.0]
    fl = {r["order_id"]: (r["first_order"], r["last_order"]) for r in Q.first_last_order(spark, base).collect()}
    assert fl[41] == fl[43] == (1, 3)


def test_baskets_and_pairs(spark, base):
    assert sorted(rows(Q.order_basket_sizes(spark, base), "order_id", "basket_size")) == [
        (11, 2), (12, 1), (13, 1), (14, 1), (21, 2), (22, 3), (41, 1), (43, 3)]
    assert sorted(rows(Q.product_pairs(spark, base), "product_a", "product_b", "pair_orders")) == [
        (100, 200, 3), (200, 300, 2)]
    assert rows(Q.orders_by_hour(spark, base), "order_hour_of_day", "orders") == [
        (0, 1), (8, 1), (9, 3), (10, 2), (14, 2), (23, 1)]


def test_unknown_product_line(spark, tmp_path):
    folder = fx.write_tables(spark, str(tmp_path / "t"), lines=fx.LINES + [(31, 999, 1, 0)])
    m = {r["user_id"]: r for r in Q.user_feature_store(spark, folder).collect()}
    assert m[3]["total_products"] == 1 and m[3]["unique_department"] is None
    assert m[3]["avg_order_hour"] is None
    assert 3 not in by_user(Q.user_segments(spark, folder), "basket_segment")
    assert 3 not in by_user(Q.favourite_department(spark, folder), "purchases")


def test_orphan_and_repeated_lines(spark, tmp_path):
    folder = fx.write_tables(spark, str(tmp_path / "t"), lines=fx.LINES + [(99, 100, 1, 0), (11, 100, 1, 0)])
    sizes = dict(rows(Q.order_basket_sizes(spark, folder), "order_id", "basket_size"))
    assert sizes[99] == 1 and sizes[11] == 3
    audit = dict(rows(Q.line_integrity_audit(spark, folder), "issue", "n_lines"))
    assert audit == {"unknown_order": 1, "unknown_product": 0, "repeated_line": 1}
    m = {r["user_id"]: r for r in Q.user_master_features(spark, folder).collect()}
    assert m[1]["unique_products"] == 2


def test_repeated_order_and_first_arrival(spark, tmp_path):
    # Order 11 is re-sent later with another hour; the first arrival wins.
    resent = fx.ORDERS + [(11, 1, "prior", 1, 0, 20, None)]
    folder = fx.write_tables(spark, str(tmp_path / "t"), orders=resent)
    assert rows(Q.primary_key_violations(spark, folder), "order_id", "n_rows") == [(11, 2)]
    hours = dict(rows(Q.orders_by_hour(spark, folder), "order_hour_of_day", "orders"))
    assert hours[8] == 1 and 20 not in hours


def test_missing_keys_are_dropped_and_reported(spark, tmp_path):
    orders = fx.ORDERS + [(50, None, "prior", 1, 0, 8, None), (51, 5, "prior", None, 0, 8, None)]
    folder = fx.write_tables(spark, str(tmp_path / "t"), orders=orders)
    conformed = Q.conform_orders(spark, folder)
    assert conformed.count() == len(fx.ORDERS)
    assert Q.user_order_counts(spark, folder).count() == 4


def test_no_first_orders_gives_null_retention(spark, tmp_path):
    orders = [r for r in fx.ORDERS if r[3] != 1]
    folder = fx.write_tables(spark, str(tmp_path / "t"), orders=orders)
    got = rows(Q.retention_curve(spark, folder), "order_number", "retention_rate")
    assert got and all(rate is None for _, rate in got)


def test_loyalty_survival_empty_without_high_loyalty(spark, tmp_path):
    folder = fx.write_tables(spark, str(tmp_path / "t"), lines=fx.LINES + [(12, 101, 2, 0)])
    assert Q.loyalty_survival(spark, folder).count() == 0


def test_segment_bounds_take_higher_label(spark, tmp_path):
    # One user with a mean basket of exactly 8 and five departments.
    products = [(i, f"p{i}", i, i) for i in range(1, 9)]
    orders = [(1, 1, "prior", 1, 0, 8, None)]
    lines = [(1, i, i, 0) for i in range(1, 9)]
    folder = fx.write_tables(spark, str(tmp_path / "t"), orders=orders, lines=lines, products=products)
    seg = Q.user_segments(spark, folder).first()
    assert seg["basket_segment"] == "MEDIUM BASKET SIZE"
    assert seg["diversity_segment"] == "MODERATE EXPLORER"


def test_results_do_not_depend_on_partitioning(spark, base, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = rows(Q.survival_hazard_table(spark, base), "order_level", "users_alive")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == rows(Q.survival_hazard_table(spark, base), "order_level", "users_alive")
    assert os.path.exists(base)
