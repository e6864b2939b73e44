"""Order history, churn times, promotions and findings worked out by hand for the small made-up tables."""

from __future__ import annotations

import os

import pytest

from basketlens import queries as Q
from basketlens.operators.catalogue import catalogue_changes
from basketlens.plans.insights import build_insights_report, top_tenth_share
from basketlens.sources.schemas import PRODUCTS
from basketlens.sources.tables import Tables
from basketlens.sources.warehouse import Warehouse
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("history") / "tables"))


def test_history_knows_only_earlier_orders(spark, folder):
    got = {r["order_id"]: tuple(r)[2:] for r in Q.build_order_history_features(spark, folder).collect()}
    assert len(got) == 10
    assert got[13] == pytest.approx((3, 3, 7.0, 4, 2, 4 / 3, 2 / 4, 7.0, 0))
    assert got[15] == pytest.approx((5, 5, 7.0, 5, 2, 5 / 4, 3 / 5, None, None))
    assert got[21][-2:] == (30.0, 1)
    assert got[31] == (1, 1, None, 0, 0, None, None, None, None)


def test_records_that_end_are_not_churn(spark, folder):
    got = sorted(map(tuple, Q.time_to_churn_curve(spark, folder).collect()))
    assert got == [(0.0, 4, 1, 1, 0.75), (14.0, 2, 0, 1, 0.75), (28.0, 1, 0, 1, 0.75)]


def test_promotions(spark, folder):
    got = {r["user_id"]: tuple(r)[1:] for r in Q.build_promotion_plan(spark, folder).collect()}
    assert got[1] == (0, 9, 100, "Apple", 300, 'Chips 9" Bag')
    assert got[2] == (1, 14, 100, "Apple", None, None)
    assert got[3] == (6, 23, None, None, None, None)


def test_dashboard_totals(spark, folder):
    cells = Q.build_dashboard_cube(spark, folder).collect()
    assert [tuple(r)[6:] for r in cells if r["all_departments"] and r["all_dows"] and r["all_hours"]] == [(14, 6, 8, 3)]
    produce = [tuple(r)[6:] for r in cells if r["department_id"] == 1 and r["all_dows"] and r["all_hours"]]
    assert produce == [(6, 3, 6, 3)]


def test_findings_count_uploads_once(spark, folder, scratch_dir):
    lines = {"orders.csv": ["order_id,...", "44,4,prior,4,2,9,7.0", "no number,4,prior,5,2,9,7.0"],
             "order_products__prior.csv": ["order_id,...", "44,100,1,0", "44,200,2,1"]}
    uploads = spark.createDataFrame([(f"batch-1/{name}", i, line) for name, own in lines.items() for i, line in enumerate(own, 1)],
                                    "file_name string, line_no bigint, line string")
    t = Tables(spark, folder)
    for _ in range(2):
        report = build_insights_report(Warehouse(spark, scratch_dir), t.user_orders, t.order_products_prior, uploads)
        assert dict(map(tuple, report.collect())) == {
            "first_order_hazard": 0.25, "biggest_drop_level": 1, "orders_with_5_to_15_products": 0, "top_tenth_product_share": 6 / 16,
            "peak_hour": 9, "lifespan_high_basket": None, "lifespan_medium_basket": None, "lifespan_low_basket": 3.6667, "top_pair_orders": 4}
    assert spark.read.parquet(os.path.join(scratch_dir, "orders_quarantine")).count() == 1


def test_share_of_the_top_tenth_splits_ties(spark):
    values = spark.createDataFrame([(v,) for v in [9] + [5] * 14], "v bigint")
    assert spark.range(1).select(top_tenth_share(values, "v")).first()[0] == pytest.approx(14 / 79)
    assert spark.range(1).select(top_tenth_share(values.limit(0), "v")).first()[0] is None


def test_catalogue_changes(spark):
    old = spark.createDataFrame([(1, "Milk", 1, None), (2, "Tea", 1, 1), (3, "", 2, 2), (4, "Jam", None, 2)], PRODUCTS)
    new = spark.createDataFrame([(1, "Milk", 1, None), (2, "Tea ", 1, 1), (4, "Jam", 5, 2), (5, "Rice", 1, 1)], PRODUCTS)
    assert sorted(map(tuple, catalogue_changes(old, new).collect())) == [
        (2, "changed", "Tea", "Tea ", 1, 1, 1, 1), (3, "removed", "", None, 2, None, 2, None),
        (4, "changed", "Jam", "Jam", None, 5, 2, 2), (5, "added", None, "Rice", None, 1, None, 1)]
