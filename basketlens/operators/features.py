"""Per-user metrics and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.labels import DEFAULT_CUTS, Cuts
from basketlens.functions.ratios import r4
from basketlens.operators.profiles import basket_profile, order_profile, user_baskets

MASTER_COLUMNS = [
    "user_id", "total_orders", "max_order_number", "lifespan", "avg_order_gap", "max_order_gap",
    "total_products", "unique_products", "total_order_check", "avg_basket_size", "reorder_ratio",
    "unique_department", "unique_aisle", "frequency", "recency_net", "order_frequency_rate", "churned",
]


def user_order_counts(orders: DataFrame) -> DataFrame:
    """Number of orders per user."""
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_orders"))


def user_avg_gap(orders: DataFrame) -> DataFrame:
    """Mean of the user's known gaps; NULL when there is none."""
    return orders.groupBy("user_id").agg(F.avg("days_since_prior_order").alias("avg_gap"))


def user_avg_basket(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean items per basket over the user's orders that have lines (4 places)."""
    return user_baskets(orders, lines).select(
        "user_id", r4("items", "baskets").alias("avg_products_bought"))


def user_lifetime_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Items ever bought per user with lines, repeats and unknown products counted."""
    return user_baskets(orders, lines).select(
        "user_id", F.col("items").alias("lifetime_products"))


def user_orders_and_basket(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Highest order number and mean basket for users whose orders have lines."""
    highest = orders.groupBy("user_id").agg(F.max("order_number").alias("total_orders"))
    return (user_baskets(orders, lines).join(highest, "user_id", "inner")
            .select("user_id", "total_orders", r4("items", "baskets").alias("avg_basket_size")))


def assemble_master(orders_p: DataFrame, basket_p: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Combine the two profiles into the master feature columns (plus hour and helpers)."""
    df = orders_p.join(basket_p, "user_id", "left")
    return df.select(
        "user_id", "total_orders", "max_order_number", "lifespan", "avg_order_gap", "max_order_gap",
        "total_products", "unique_products", "total_order_check", "avg_basket_size", "reorder_ratio",
        "unique_department", "unique_aisle",
        F.col("total_orders").alias("frequency"),
        F.col("lifespan").alias("recency_net"),
        F.when(F.col("lifespan") != 0, F.col("total_orders") / F.col("lifespan")).alias("order_frequency_rate"),
        F.when(F.col("max_order_gap") >= cuts.churn_days, 1).otherwise(0).cast("int").alias("churned"),
        "mean_known_gap", "hour_sum", "hour_count", "matched_products", "max_level_with_lines",
    )


def user_master_frame(orders: DataFrame, lines: DataFrame, products: DataFrame,
                      cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Master features with the helper columns other operators reuse."""
    return assemble_master(order_profile(orders), basket_profile(orders, lines, products), cuts)


def user_master_features(orders: DataFrame, lines: DataFrame, products: DataFrame,
                         cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Order, gap, basket, reorder, diversity, frequency and churn-proxy features per user."""
    return user_master_frame(orders, lines, products, cuts).select(*MASTER_COLUMNS)


def avg_order_hour(master: DataFrame):
    """Mean order hour (4 places), NULL when no line of the user matches a product."""
    return F.when(F.col("unique_department").isNotNull(), r4("hour_sum", "hour_count"))


def user_feature_store(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Ten master features plus the mean order hour."""
    m = user_master_frame(orders, lines, products)
    return m.select(
        "user_id", "total_orders", "max_order_number", "avg_order_gap", "total_products",
        "unique_products", "avg_basket_size", "reorder_ratio", "unique_department", "unique_aisle",
        avg_order_hour(m).alias("avg_order_hour"))
