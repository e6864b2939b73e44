"""Quality of the next-order models on held-out users, and what they may know."""

from __future__ import annotations

import os

from basketlens import queries as Q
from basketlens.plans.next_order import numbered_baskets, reorder_features
from tests.conftest import data_dir


def test_timing_beats_the_median(spark, scratch_dir):
    scores = Q.next_order_timing(spark, data_dir("sf0.01"), scratch_dir)
    assert scores.where("predicted_days < 0 or predicted_days > 30").count() == 0
    metrics = spark.read.parquet(os.path.join(scratch_dir, "timing_metrics")).first()
    assert metrics["held_out_users"] >= 200 and metrics["mean_error"] < 0.9 * metrics["median_error"]
    users = Q.user_order_counts(spark, data_dir("sf0.01"))
    assert spark.read.parquet(os.path.join(scratch_dir, "coming_orders")).count() == users.count()


def test_reorders_are_ranked_well(spark, scratch_dir):
    scores = Q.reorder_prediction(spark, data_dir("sf0.01"), scratch_dir)
    assert scores.count() == scores.select("user_id", "product_id").distinct().count()
    metrics = spark.read.parquet(os.path.join(scratch_dir, "reorder_metrics")).first()
    assert metrics["held_out_users"] >= 200 and metrics["held_out_auc"] > 0.75


def test_features_leave_the_latest_basket_out(spark):
    orders = spark.createDataFrame([(i, 1, i) for i in (1, 2, 3, 4)], "order_id bigint, user_id bigint, order_number int")
    lines = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (2, 20), (4, 20), (4, 30)], "order_id bigint, product_id bigint")
    baskets = numbered_baskets(orders, lines)

    def features(skipped):
        columns = ("times", "since_last", "baskets", "mean_basket")
        return {r["product_id"]: tuple(r[c] for c in columns) for r in reorder_features(baskets, skipped).collect()}

    assert features(1) == {10: (2, 1, 2, 1.5), 20: (1, 1, 2, 1.5)}
    assert features(0) == {10: (2, 2, 3, 5 / 3), 20: (2, 1, 3, 5 / 3), 30: (1, 1, 3, 5 / 3)}
