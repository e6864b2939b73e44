"""Shared per-user profiles that most features and segments are built from.

``order_profile`` needs the orders only.  ``basket_profile`` joins the lines
to the orders once (the largest shuffle of the library) and computes every
per-user line statistic in that single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ratios import r4


def order_profile(orders: DataFrame) -> DataFrame:
    """Per user: order count, highest number, gap sums and means, hours."""
    gap = F.col("days_since_prior_order")
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.max("order_number").alias("max_order_number"),
        F.coalesce(F.sum(gap), F.lit(0.0)).alias("lifespan"),
        F.avg(F.coalesce(gap, F.lit(0.0))).alias("avg_order_gap"),
        F.avg(gap).alias("mean_known_gap"),
        F.max(gap).alias("max_order_gap"),
        F.sum("order_hour_of_day").alias("hour_sum"),
        F.count("order_hour_of_day").alias("hour_count"),
    )


def lines_of_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order is in ``orders``, with the order's user and number."""
    return lines.join(orders.select("order_id", "user_id", "order_number"), "order_id", "inner")


def basket_profile(orders: DataFrame, lines: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Per user with lines: items, reorders, distinct counts, catalogued products.

    Products are left-joined: item counts include unknown products while the
    department and aisle counts only see lines whose product is catalogued.
    They are NULL when no line of the user matches a product.

    The lines are reduced to one row per order before they meet the orders.  Each
    order then gives one row per product and one without a product, which carries its
    totals, so that a single grouping by user and product serves all counts.  The
    catalogue joins only after it, and no user's lines are collected in one place.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count("product_id").alias("items"), F.sum("reordered").alias("reordered"), F.collect_set("product_id").alias("products"))
    totals = ["items", "reordered", "order_number"]
    rows = per_order.join(orders.select("order_id", "user_id", "order_number"), "order_id").select(
        "user_id", *totals, F.explode(F.concat(F.array(F.lit(None).cast("long")), "products")).alias("product_id"))
    whole = F.col("product_id").isNull()
    per_product = rows.groupBy("user_id", "product_id").agg(
        F.sum(F.when(whole, F.col("items"))).alias("items"), F.sum(F.when(whole, F.col("reordered"))).alias("reordered"),
        F.max("order_number").alias("order_number"), F.count_if(whole).alias("orders"))
    if products is not None:
        per_product = per_product.join(
            products.select("product_id", "department_id", "aisle_id", F.lit(True).alias("_known")), "product_id", "left")
    else:
        per_product = per_product.select("*", *[F.lit(None).cast("int").alias(c) for c in ("department_id", "aisle_id", "_known")])
    agg = per_product.groupBy("user_id").agg(
        F.sum("items").alias("total_products"), F.sum("orders").alias("total_order_check"),
        F.sum("reordered").cast("long").alias("reordered_sum"), F.max("order_number").alias("max_level_with_lines"),
        F.count("product_id").alias("unique_products"), F.count("_known").alias("matched_products"),
        # There are few departments and aisles, so their sets stay small.
        F.size(F.collect_set("department_id")).cast("long").alias("departments"),
        F.size(F.collect_set("aisle_id")).cast("long").alias("aisles"))
    matched = F.col("matched_products") > 0
    return agg.select(
        "user_id", "total_products", "unique_products", "total_order_check",
        r4("total_products", "total_order_check").alias("avg_basket_size"),
        r4("reordered_sum", "total_products").alias("reorder_ratio"),
        F.when(matched, F.col("departments")).alias("unique_department"),
        F.when(matched, F.col("aisles")).alias("unique_aisle"),
        "matched_products", "max_level_with_lines",
    )


def order_basket_sizes(lines: DataFrame) -> DataFrame:
    """Non-NULL product lines per order id of the lines, repeats counted."""
    return lines.groupBy("order_id").agg(F.count("product_id").alias("basket_size"))


def user_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user with lines: items and baskets, aggregated per order before the join."""
    sizes = order_basket_sizes(lines)
    return (sizes.join(orders.select("order_id", "user_id"), "order_id", "inner")
            .groupBy("user_id").agg(F.sum("basket_size").alias("items"),
                                    F.count(F.lit(1)).alias("baskets")))
