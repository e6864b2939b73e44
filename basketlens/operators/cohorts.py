"""Retention by first-order weekday, repeat purchases and first-order products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.ratios import r4


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Share of each cohort's users who reached an order number.

    A user's cohort is the weekday of their lowest-numbered order (ties to the
    smaller order id); a NULL weekday is a cohort of its own.  The rate is
    taken from the users with an order numbered 1.
    """
    cohort = orders.groupBy("user_id").agg(
        F.min(F.struct("order_number", "order_id", "order_dow")).alias("first")).select(
        "user_id", F.col("first.order_dow").alias("first_order_dow"))
    counts = orders.select("user_id", "order_number").distinct().join(cohort, "user_id").groupBy(
        "first_order_dow", "order_number").agg(F.count("*").alias("retained_users"))
    # The window runs over one row per weekday and order number.
    started = F.sum(F.when(F.col("order_number") == 1, F.col("retained_users"))).over(Window.partitionBy("first_order_dow"))
    return counts.select("first_order_dow", "order_number", "retained_users",
                         r4(F.col("retained_users"), started).alias("retention_rate"))


def reorder_interval_by_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean days between successive purchases of a product by the same user.

    Days are summed over all the user's orders in between, with or without
    lines; an unknown gap counts as 0.  Orders with the same number are one
    purchase.
    """
    user = Window.partitionBy("user_id").orderBy("order_number")
    timed = orders.select("order_id", "user_id", "order_number", F.sum(
        F.coalesce("days_since_prior_order", F.lit(0.0))).over(user).alias("day"))  # orders with one number share a day
    bought = timed.join(lines.where("product_id is not null").select("order_id", "product_id"), "order_id").select(
        "user_id", "product_id", "order_number", "day").distinct()
    # The gaps between successive purchases add up to the time from the first to the last.
    spans = bought.groupBy("user_id", "product_id").agg(
        (F.count("*") - 1).alias("intervals"), (F.max("day") - F.min("day")).alias("days"))
    return spans.where("intervals > 0").groupBy("product_id").agg(
        F.sum("intervals").alias("intervals"), (F.sum("days") / F.sum("intervals")).alias("mean_days"))


def basket_position_reorder_rates(lines: DataFrame) -> DataFrame:
    """Lines and share of reorders at each cart position, over all stored lines."""
    return lines.groupBy("add_to_cart_order").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
        F.avg((F.col("reordered") == 1).cast("int")).alias("reorder_rate"))


def first_order_product_lifespan(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """How many orders the users placed in all whose first order held a product.

    ``lifespan_lift`` compares their mean with that of all users who have lines
    in an order numbered 1.
    """
    lifespan = orders.groupBy("user_id").agg(F.max("order_number").alias("lifespan"))
    firsts = orders.where("order_number = 1").select("order_id", "user_id").join(
        lines.select("order_id", "product_id"), "order_id").select("user_id", "product_id").distinct().join(lifespan, "user_id")
    overall = firsts.select("user_id", "lifespan").distinct().agg(F.avg("lifespan").alias("overall"))
    by_product = firsts.where("product_id is not null").groupBy("product_id").agg(
        F.count("*").alias("users"), F.avg("lifespan").alias("avg_lifespan_orders"))
    return by_product.join(products.select("product_id", "product_name"), "product_id", "left").join(
        F.broadcast(overall)).select(  # one row
        "product_id", "product_name", "users", "avg_lifespan_orders",
        (F.col("avg_lifespan_orders") / F.col("overall")).alias("lifespan_lift"))
