"""Jobs and live tiles end with the same rows as their plain-SQL statements."""

from __future__ import annotations

import pytest

from basketlens import queries as Q
from basketlens.operators import (
    affinity_sql,
    baskets_sql,
    dashboard_sql,
    history_sql,
    lifetable_sql,
    promotions_sql,
    sequences_sql,
)
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "build_retention_report": (lifetable_sql.BUILD_RETENTION_REPORT_SQL, True),
    "build_order_facts": (baskets_sql.BUILD_ORDER_FACTS_SQL, False),
    "build_recommendations": (affinity_sql.BUILD_RECOMMENDATIONS_SQL, False),
    "build_order_history_features": (history_sql.BUILD_ORDER_HISTORY_FEATURES_SQL, False),
    "build_dashboard_cube": (dashboard_sql.BUILD_DASHBOARD_CUBE_SQL, False),
    "build_promotion_plan": (promotions_sql.BUILD_PROMOTION_PLAN_SQL, False),
    "stream_orders_by_hour": (sequences_sql.ORDERS_BY_HOUR_SQL, False),
    "stream_retention_counts": (lifetable_sql.USERS_BY_ORDER_NUMBER_SQL, True),
    "stream_basket_sizes": (baskets_sql.ORDER_BASKET_SIZES_SQL, False),
    "stream_top_products": (baskets_sql.STREAM_TOP_PRODUCTS_SQL, True),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    sql, ordered = CASES[name]
    path = data_dir(folder)
    assert_same(getattr(Q, name)(spark, path), path, sql, ordered)
