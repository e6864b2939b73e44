"""Every analysis with a plain-SQL statement returns exactly what the statement returns.

Runs on the sf0.01 tables and on the odd tables (nulls, repeats, orphans).
"""

from __future__ import annotations

import pytest

from basketlens import queries as Q
from basketlens.operators import (
    affinity_sql,
    baskets_sql,
    cohorts_sql,
    conform_sql,
    features_sql,
    history_sql,
    lifetable_sql,
    promotions_sql,
    segments_sql,
    sequences_sql,
)
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "users_by_order_number": (lifetable_sql.USERS_BY_ORDER_NUMBER_SQL, True),
    "retention_curve": (lifetable_sql.RETENTION_CURVE_SQL, True),
    "retention_series": (lifetable_sql.RETENTION_SERIES_SQL, True),
    "user_max_orders": (lifetable_sql.USER_MAX_ORDERS_SQL, False),
    "lifespan_distribution": (lifetable_sql.LIFESPAN_DISTRIBUTION_SQL, True),
    "lifecycle_funnel": (lifetable_sql.LIFECYCLE_FUNNEL_SQL, True),
    "survival_table": (lifetable_sql.SURVIVAL_TABLE_SQL, True),
    "survival_rate": (lifetable_sql.SURVIVAL_RATE_SQL, True),
    "survival_series": (lifetable_sql.SURVIVAL_SERIES_SQL, False),
    "hazard_percent": (lifetable_sql.HAZARD_PERCENT_SQL, True),
    "survival_hazard_table": (lifetable_sql.SURVIVAL_HAZARD_TABLE_SQL, True),
    "time_to_churn_curve": (history_sql.TIME_TO_CHURN_CURVE_SQL, False),
    "recommendation_backtest": (promotions_sql.RECOMMENDATION_BACKTEST_SQL, False),
    "dedupe_orders": (conform_sql.DEDUPE_ORDERS_SQL, False),
    "conform_orders": (conform_sql.CONFORM_ORDERS_SQL, False),
    "primary_key_violations": (conform_sql.PRIMARY_KEY_VIOLATIONS_SQL, False),
    "table_row_counts": (conform_sql.TABLE_ROW_COUNTS_SQL, False),
    "line_integrity_audit": (conform_sql.LINE_INTEGRITY_AUDIT_SQL, False),
    "order_number_gap_audit": (conform_sql.ORDER_NUMBER_GAP_AUDIT_SQL, False),
    "user_order_counts": (features_sql.USER_ORDER_COUNTS_SQL, False),
    "user_avg_gap": (features_sql.USER_AVG_GAP_SQL, False),
    "user_avg_basket": (features_sql.USER_AVG_BASKET_SQL, False),
    "user_lifetime_products": (features_sql.USER_LIFETIME_PRODUCTS_SQL, False),
    "user_orders_and_basket": (features_sql.USER_ORDERS_AND_BASKET_SQL, False),
    "user_master_features": (features_sql.USER_MASTER_FEATURES_SQL, False),
    "user_feature_store": (features_sql.USER_FEATURE_STORE_SQL, False),
    "user_recency": (features_sql.USER_RECENCY_SQL, False),
    "top_users_by_orders": (features_sql.TOP_USERS_BY_ORDERS_SQL, True),
    "order_timeline": (sequences_sql.ORDER_TIMELINE_SQL, False),
    "first_last_order": (sequences_sql.FIRST_LAST_ORDER_SQL, False),
    "previous_order_gap": (sequences_sql.PREVIOUS_ORDER_GAP_SQL, False),
    "orders_by_hour": (sequences_sql.ORDERS_BY_HOUR_SQL, False),
    "orders_by_dow_hour": (sequences_sql.ORDERS_BY_DOW_HOUR_SQL, False),
    "customer_retention_cohorts": (cohorts_sql.CUSTOMER_RETENTION_COHORTS_SQL, False),
    "reorder_interval_by_product": (cohorts_sql.REORDER_INTERVAL_BY_PRODUCT_SQL, False),
    "basket_position_reorder_rates": (cohorts_sql.BASKET_POSITION_REORDER_RATES_SQL, False),
    "first_order_product_lifespan": (cohorts_sql.FIRST_ORDER_PRODUCT_LIFESPAN_SQL, False),
    "user_segments": (segments_sql.USER_SEGMENTS_SQL, False),
    "lifespan_by_basket_segment": (segments_sql.LIFESPAN_BY_BASKET_SEGMENT_SQL, False),
    "lifespan_by_diversity_segment": (segments_sql.LIFESPAN_BY_DIVERSITY_SEGMENT_SQL, False),
    "lifespan_by_speed_segment": (segments_sql.LIFESPAN_BY_SPEED_SEGMENT_SQL, False),
    "favourite_department": (segments_sql.FAVOURITE_DEPARTMENT_SQL, False),
    "lifespan_by_favourite_department": (segments_sql.LIFESPAN_BY_FAVOURITE_DEPARTMENT_SQL, True),
    "loyalty_survival": (segments_sql.LOYALTY_SURVIVAL_SQL, True),
    "segment_survival_curve": (segments_sql.SEGMENT_SURVIVAL_CURVE_SQL, False),
    "department_survival_curve": (segments_sql.DEPARTMENT_SURVIVAL_CURVE_SQL, False),
    "retention_by_speed_segment": (segments_sql.RETENTION_BY_SPEED_SEGMENT_SQL, False),
    "churn_rate_by_segment": (segments_sql.CHURN_RATE_BY_SEGMENT_SQL, False),
    "clv_by_segment": (segments_sql.CLV_BY_SEGMENT_SQL, False),
    "order_basket_sizes": (baskets_sql.ORDER_BASKET_SIZES_SQL, False),
    "basket_size_distribution": (baskets_sql.BASKET_SIZE_DISTRIBUTION_SQL, True),
    "clv_distribution": (baskets_sql.CLV_DISTRIBUTION_SQL, True),
    "clv_concentration": (baskets_sql.CLV_CONCENTRATION_SQL, True),
    "product_popularity": (baskets_sql.PRODUCT_POPULARITY_SQL, False),
    "department_reorder_rates": (baskets_sql.DEPARTMENT_REORDER_RATES_SQL, False),
    "product_pairs": (affinity_sql.PRODUCT_PAIRS_SQL, False),
    "product_recommendations": (affinity_sql.PRODUCT_RECOMMENDATIONS_SQL, False),
    "frequent_itemsets": (affinity_sql.FREQUENT_ITEMSETS_SQL, False),
    "association_rules": (affinity_sql.ASSOCIATION_RULES_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    sql, ordered = CASES[name]
    path = data_dir(folder)
    assert_same(getattr(Q, name)(spark, path), path, sql, ordered)
