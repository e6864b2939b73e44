"""Sketch results within their stated error, and model results with their stated properties."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketlens import queries as Q
from basketlens.operators.features import user_lifetime_products
from basketlens.operators.conform import clean_orders
from basketlens.operators.profiles import order_basket_sizes
from basketlens.plans.models import SEGMENT_FEATURES
from basketlens.sources.tables import Tables
from tests.conftest import data_dir


def _rank_ok(values: list, p: float, got) -> bool:
    """``got`` occurs in values and its rank lies within 1% of N of ceil(p N)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_basket_size_quantiles(spark, folder):
    sizes = [r[0] for r in order_basket_sizes(Tables(spark, folder).order_products_prior)
             .select("basket_size").collect()]
    for r in Q.approx_basket_size_quantiles(spark, folder).collect():
        assert _rank_ok(sizes, r["p"], r["basket_size"])


def test_clv_quantiles(spark, folder):
    t = Tables(spark, folder)
    values = [r[0] for r in user_lifetime_products(clean_orders(t.user_orders), t.order_products_prior)
              .select("lifetime_products").collect()]
    got = Q.approx_clv_quantiles(spark, folder).collect()
    assert [r["p"] for r in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    for r in got:
        assert _rank_ok(values, r["p"], r["lifetime_products"])


def test_gap_quantiles(spark, folder):
    orders = clean_orders(Tables(spark, folder).user_orders)
    for r in Q.approx_gap_quantiles(spark, folder).collect():
        group = orders if r["order_dow"] is None else orders.where(F.col("order_dow") == r["order_dow"])
        gaps = [x[0] for x in group.where(F.col("days_since_prior_order").isNotNull())
                .select("days_since_prior_order").collect()]
        assert r["n_gaps"] == len(gaps)
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(gaps, p, r[col])


def test_distinct_users_within_error(spark, folder):
    exact = {r[0]: r[1] for r in Q.users_by_order_number(spark, folder).collect()}
    approx = {r[0]: r[1] for r in Q.approx_users_by_order_number(spark, folder).collect()}
    assert set(exact) == set(approx)
    within = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within >= 0.95 * len(exact) and min(approx.values()) >= 1


def test_heavy_hitters(spark, folder):
    lines = Tables(spark, folder).order_products_prior.where(F.col("product_id").isNotNull())
    n = lines.count()
    exact = dict(map(tuple, lines.groupBy("product_id").count().collect()))
    got = dict(map(tuple, Q.approx_top_products(spark, folder).collect()))
    assert {p for p, c in exact.items() if c > 0.001 * n} <= set(got)
    assert all(exact[p] >= 0.0005 * n and abs(c - exact[p]) <= 0.0005 * n for p, c in got.items())


def test_churn_model_quality(spark, folder):
    scores = Q.churn_prediction(spark, folder)
    held = scores.where("held_out").withColumn("label", F.col("churned").cast("double"))
    n_held = held.count()
    assert 0.1 * scores.count() < n_held < 0.3 * scores.count()
    assert scores.where("churn_probability < 0 or churn_probability > 1").count() == 0
    if n_held >= 200:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_probability").evaluate(held)
        assert auc >= 0.6


def test_segmentation_is_a_fixed_point(spark, folder):
    members = Q.customer_segmentation_model(spark, folder)
    t = Tables(spark, folder)
    from basketlens.operators.features import user_master_features
    from basketlens.plans.models import _filled, _standardised
    master = user_master_features(clean_orders(t.user_orders), t.order_products_prior, t.products)
    z = _standardised(_filled(master, SEGMENT_FEATURES), SEGMENT_FEATURES)
    joined = z.join(members, "user_id")
    centres = {r["cluster"]: [r[c] for c in SEGMENT_FEATURES]
               for r in joined.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()}
    assert sorted(centres) == list(range(5))
    for r in joined.collect():
        d = {k: math.dist([r[c] for c in SEGMENT_FEATURES], v) for k, v in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-6
        assert abs(d[r["cluster"]] - r["distance"]) <= 1e-6
