"""Ready-to-run analyses over a data folder.

Each function takes a session and the folder holding the stored tables
(``user_orders``, ``order_products_prior``, ``products``, ``aisles``,
``departments``, ``upload_lines``, one Parquet file each) and returns the
result as a lazy DataFrame.  Orders are always first reduced to one row per
order_id (first arrival wins) without rows lacking a user or order number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import (
    affinity,
    approx,
    baskets,
    cohorts,
    conform,
    dashboard,
    features,
    history,
    lifetable,
    promotions,
    segments,
    sequences,
)
from basketlens.operators.profiles import order_basket_sizes as _order_basket_sizes
from basketlens.sources.tables import Tables


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.clean_orders(Tables(spark, folder).user_orders)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).order_products_prior


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).products


# Feed audits and conformance ------------------------------------------------

def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order_id of the feed, the first arrival."""
    return conform.dedupe_orders(Tables(spark, folder).user_orders)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids carried by more than one feed row."""
    return conform.primary_key_violations(Tables(spark, folder).user_orders)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of each business table."""
    t = Tables(spark, folder)
    return conform.table_row_counts({
        "user_orders": t.user_orders, "order_products_prior": t.order_products_prior,
        "products": t.products, "aisles": t.aisles, "departments": t.departments})


def line_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with an unknown order or product, and verbatim repeats."""
    t = Tables(spark, folder)
    return conform.line_integrity_audit(t.order_products_prior, conform.dedupe_orders(t.user_orders),
                                        t.products)


def order_number_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose order numbers skip or repeat."""
    return conform.order_number_gap_audit(_orders(spark, folder))


# Retention, survival and hazard --------------------------------------------

def users_by_order_number(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.users_by_order_number_report(_orders(spark, folder))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.retention_curve(_orders(spark, folder))


def retention_series(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.retention_series(_orders(spark, folder))


def user_max_orders(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.user_max_orders(_orders(spark, folder))


def lifespan_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.lifespan_distribution(_orders(spark, folder))


def lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.lifecycle_funnel(_orders(spark, folder))


def survival_table(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.survival_table(_orders(spark, folder))


def survival_rate(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.survival_rate(_orders(spark, folder))


def hazard_percent(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.hazard_percent(_orders(spark, folder))


def survival_hazard_table(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.survival_hazard_table(_orders(spark, folder))


def survival_series(spark: SparkSession, folder: str) -> DataFrame:
    return lifetable.survival_series(_orders(spark, folder))


def time_to_churn_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users not yet churned by days since their first order."""
    return history.time_to_churn_curve(_orders(spark, folder))


# Per-user metrics ------------------------------------------------------------

def user_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_order_counts(_orders(spark, folder))


def user_avg_gap(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_avg_gap(_orders(spark, folder))


def user_avg_basket(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_avg_basket(_orders(spark, folder), _lines(spark, folder))


def user_master_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_master_features(_orders(spark, folder), _lines(spark, folder),
                                         _products(spark, folder))


def user_recency(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.user_recency(_orders(spark, folder))


def top_users_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.top_users_by_orders(_orders(spark, folder))


def user_orders_and_basket(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_orders_and_basket(_orders(spark, folder), _lines(spark, folder))


def user_feature_store(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Write the feature table, replacing its previous version whole, and return it."""
    built = features.user_feature_store(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))
    return _warehouse(spark, "user_feature_store", tables).write("user_feature_store", built)


def user_lifetime_products(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_lifetime_products(_orders(spark, folder), _lines(spark, folder))


# Cohorts and repeat purchases -------------------------------------------------

def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention by the weekday of each user's first order."""
    return cohorts.customer_retention_cohorts(_orders(spark, folder))


def reorder_interval_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days until a user buys each product again."""
    return cohorts.reorder_interval_by_product(_orders(spark, folder), _lines(spark, folder))


def basket_position_reorder_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reorders at each position of the cart."""
    return cohorts.basket_position_reorder_rates(_lines(spark, folder))


def first_order_product_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """Lifespan of the customers who began with each product."""
    return cohorts.first_order_product_lifespan(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))


# Segments -------------------------------------------------------------------

def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.user_segments(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))


def lifespan_by_basket_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lifespan_by_basket_segment(_orders(spark, folder), _lines(spark, folder))


def lifespan_by_diversity_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lifespan_by_diversity_segment(_orders(spark, folder), _lines(spark, folder),
                                                  _products(spark, folder))


def lifespan_by_speed_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lifespan_by_speed_segment(_orders(spark, folder))


def favourite_department(spark: SparkSession, folder: str) -> DataFrame:
    return segments.favourite_department(_orders(spark, folder), _lines(spark, folder),
                                         _products(spark, folder))


def lifespan_by_favourite_department(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lifespan_by_favourite_department(_orders(spark, folder), _lines(spark, folder),
                                                     _products(spark, folder))


def loyalty_survival(spark: SparkSession, folder: str) -> DataFrame:
    return segments.loyalty_survival(_orders(spark, folder), _lines(spark, folder))


def segment_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    return segments.loyalty_survival_curve(_orders(spark, folder), _lines(spark, folder))


def department_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    return segments.department_survival_curve(_orders(spark, folder), _lines(spark, folder),
                                              _products(spark, folder))


def retention_by_speed_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.retention_by_speed_segment(_orders(spark, folder))


def churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.churn_rate_by_segment(_orders(spark, folder), _lines(spark, folder),
                                          _products(spark, folder))


def clv_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.clv_by_segment(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))


# Sequences and time of day --------------------------------------------------

def order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.order_timeline(_orders(spark, folder))


def first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.first_last_order(_orders(spark, folder))


def previous_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.previous_order_gap(_orders(spark, folder))


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.orders_by_hour(_orders(spark, folder))


def orders_by_dow_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.orders_by_dow_hour(_orders(spark, folder))


# Baskets, lifetime value and products --------------------------------------

def order_basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return _order_basket_sizes(_lines(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_size_distribution(_lines(spark, folder))


def clv_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.clv_distribution(_orders(spark, folder), _lines(spark, folder))


def clv_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.clv_concentration(_orders(spark, folder), _lines(spark, folder))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_popularity(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))


def department_reorder_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return baskets.department_reorder_rates(t.order_products_prior, t.products, t.aisles, t.departments)


# Affinity -------------------------------------------------------------------

def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.product_pairs(_lines(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.product_recommendations(_lines(spark, folder))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the recommended partners and of the most popular products in withheld baskets."""
    return promotions.recommendation_backtest(_orders(spark, folder), _lines(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.frequent_itemsets(_lines(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.association_rules(_lines(spark, folder))


# Approximate views ----------------------------------------------------------

def approx_users_by_order_number(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_users_by_order_number(_orders(spark, folder))


def approx_basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_basket_size_quantiles(_lines(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_gap_quantiles(_orders(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_lines(spark, folder))


def approx_distinct_products_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_products_by_department(_lines(spark, folder), _products(spark, folder))


def approx_clv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_clv_quantiles(_orders(spark, folder), _lines(spark, folder))


# Load, merge and incremental jobs ------------------------------------------
# Jobs write their tables to the folder ``tables`` and return what they wrote.  A later
# run with the same folder replaces, adds to or goes on with them.  Without one, each run
# gets a fresh folder under the session's shared folder.

def _warehouse(spark: SparkSession, job: str, tables: str | None):
    from basketlens.session import run_folder
    from basketlens.sources.warehouse import Warehouse
    return Warehouse(spark, tables or run_folder(spark, job))


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).upload_lines


def conform_orders(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Feed rows with both keys in the declared schema; rejected keys are written aside."""
    result = conform.conform_orders(Tables(spark, folder).user_orders)
    _warehouse(spark, "conform_orders", tables).write("orders_rejected", result.rejected)
    return result.rows


def merge_order_upload(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import uploads
    wh = _warehouse(spark, "merge_order_upload", tables)
    merged = uploads.merge_order_upload(Tables(spark, folder).user_orders, _uploads(spark, folder))
    wh.write("orders_quarantine", merged.quarantine)
    return wh.write("user_orders", merged.orders)


def apply_upload_batch(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import uploads
    t = Tables(spark, folder)
    return uploads.apply_upload_batch(_warehouse(spark, "apply_upload_batch", tables), t.user_orders,
                                      t.order_products_prior, t.upload_lines)


def refresh_features_incremental(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import features as feature_jobs
    t = Tables(spark, folder)
    return feature_jobs.refresh_features_incremental(
        _warehouse(spark, "refresh_features_incremental", tables), t.user_orders, t.order_products_prior,
        t.products, t.upload_lines)


def build_user_features(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import features as feature_jobs
    t = Tables(spark, folder)
    return feature_jobs.build_user_features(_warehouse(spark, "build_user_features", tables), t.user_orders,
                                            t.order_products_prior, t.products)


def build_retention_report(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import reports
    return reports.build_retention_report(_warehouse(spark, "build_retention_report", tables),
                                          Tables(spark, folder).user_orders)


def build_order_facts(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import reports
    t = Tables(spark, folder)
    return reports.build_order_facts(_warehouse(spark, "build_order_facts", tables), t.user_orders,
                                     t.order_products_prior, t.products)


def build_recommendations(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import reports
    t = Tables(spark, folder)
    return reports.build_recommendations(_warehouse(spark, "build_recommendations", tables),
                                         t.order_products_prior, t.products)


def build_insights_report(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Apply the uploads and write the headline findings."""
    from basketlens.plans import insights
    t = Tables(spark, folder)
    return insights.build_insights_report(_warehouse(spark, "build_insights_report", tables), t.user_orders,
                                          t.order_products_prior, t.upload_lines)


def build_order_history_features(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Write each user's behaviour as known at every order."""
    built = history.order_history_features(_orders(spark, folder), _lines(spark, folder))
    return _warehouse(spark, "build_order_history_features", tables).write("order_history_features", built)


def build_dashboard_cube(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Write the counts per department, weekday and hour with all totals."""
    built = dashboard.dashboard_cube(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))
    return _warehouse(spark, "build_dashboard_cube", tables).write("dashboard_cube", built)


def build_promotion_plan(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Write each user's usual time to order, staple product and a new product to suggest."""
    built = promotions.promotion_plan(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))
    return _warehouse(spark, "build_promotion_plan", tables).write("promotion_plan", built)


def export_chart_series(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import reports
    t = Tables(spark, folder)
    return reports.export_chart_series(_warehouse(spark, "export_chart_series", tables), t.user_orders,
                                       t.order_products_prior)


# Models ---------------------------------------------------------------------

def churn_prediction(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import models
    t = Tables(spark, folder)
    return models.churn_prediction(_warehouse(spark, "churn_prediction", tables), t.user_orders,
                                   t.order_products_prior, t.products)


def customer_segmentation_model(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.plans import models
    t = Tables(spark, folder)
    return models.customer_segmentation_model(_warehouse(spark, "customer_segmentation_model", tables),
                                              t.user_orders, t.order_products_prior, t.products)


def next_order_timing(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Days before each user's last order, predicted from the earlier ones."""
    from basketlens.plans import next_order
    t = Tables(spark, folder)
    return next_order.next_order_timing(_warehouse(spark, "next_order_timing", tables), t.user_orders, t.order_products_prior)


def reorder_prediction(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """The chance that each product a user has bought is in their latest basket."""
    from basketlens.plans import next_order
    t = Tables(spark, folder)
    return next_order.reorder_prediction(_warehouse(spark, "reorder_prediction", tables), t.user_orders, t.order_products_prior)


def user_recommendations(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Ten new products for every user, from what users with similar purchases bought."""
    from basketlens.plans import recommender
    t = Tables(spark, folder)
    return recommender.user_recommendations(_warehouse(spark, "user_recommendations", tables), t.user_orders, t.order_products_prior)


# Streaming tiles and ingest ---------------------------------------------------
# The stream reads the stored table's files; its state lives with the tile's tables.

def stream_orders_by_hour(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.streaming import tiles
    return tiles.orders_by_hour(spark, f"{folder}/user_orders.parquet", _warehouse(spark, "stream_orders_by_hour", tables).root)


def stream_retention_counts(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.streaming import tiles
    return tiles.retention_counts(spark, f"{folder}/user_orders.parquet", _warehouse(spark, "stream_retention_counts", tables).root)


def stream_basket_sizes(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.streaming import tiles
    return tiles.basket_sizes(spark, f"{folder}/order_products_prior.parquet", _warehouse(spark, "stream_basket_sizes", tables).root)


def stream_top_products(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.streaming import tiles
    return tiles.top_products(spark, f"{folder}/order_products_prior.parquet", _products(spark, folder),
                              _warehouse(spark, "stream_top_products", tables).root)


def stream_upload_ingest(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    from basketlens.streaming import ingest
    t = Tables(spark, folder)
    return ingest.stream_upload_ingest(spark, f"{folder}/upload_lines.parquet",
                                       _warehouse(spark, "stream_upload_ingest", tables), t.user_orders, t.order_products_prior)
