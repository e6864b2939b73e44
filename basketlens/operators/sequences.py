"""Per-user order sequences and time-of-day counts.

Windows hold one user's orders, which are sorted and spilled by Spark, and several
windows over the users share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_gap(gap: Column) -> Column:
    """Total of a user's gaps up to and including each order's number; equal numbers share it."""
    return F.sum(gap).over(Window.partitionBy("user_id").orderBy("order_number")
                           .rangeBetween(Window.unboundedPreceding, Window.currentRow))


def order_timeline(orders: DataFrame) -> DataFrame:
    """Running sum of a user's gaps at every order; NULL until a gap is known."""
    return orders.select("order_id", "user_id", "order_number",
                         running_gap(F.col("days_since_prior_order")).alias("cumulative_days"))


def user_recency(orders: DataFrame) -> DataFrame:
    """Each user's largest running day count, the largest over all users, and the gap."""
    days = running_gap(F.coalesce("days_since_prior_order", F.lit(0.0)))
    last = orders.select("user_id", days.alias("day")).groupBy("user_id").agg(F.max("day").alias("last_day"))
    global_max = last.agg(F.max("last_day")).scalar()
    return last.select("user_id", "last_day", global_max.alias("global_max_day"),
                       (global_max - F.col("last_day")).alias("true_recency_days"))


def first_last_order(orders: DataFrame) -> DataFrame:
    """The user's lowest and highest order number on each of the user's orders."""
    user = Window.partitionBy("user_id")
    return orders.select("order_id", "user_id", "order_number", F.min("order_number").over(user).alias("first_order"),
                         F.max("order_number").over(user).alias("last_order"))


def previous_order_gap(orders: DataFrame) -> DataFrame:
    """Each gap beside the gap of the user's preceding order (by number, then id)."""
    w = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    return orders.select("order_id", "user_id", "order_number", "days_since_prior_order",
                         F.lag("days_since_prior_order").over(w).alias("prev_gap"))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders per hour of day; a NULL hour is its own row."""
    return (orders.groupBy("order_hour_of_day").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("order_hour_of_day"))


def orders_by_dow_hour(orders: DataFrame) -> DataFrame:
    """Orders per (day of week, hour) and their share of all orders."""
    cells = orders.groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("orders"))
    return (cells.select("order_dow", "order_hour_of_day", "orders",
                         (F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("share"))
            .orderBy("order_dow", "order_hour_of_day"))


def top_users_by_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the highest order number, ties to the smaller user_id."""
    return (orders.groupBy("user_id").agg(F.max("order_number").alias("total_orders"))
            .orderBy(F.col("total_orders").desc(), F.col("user_id").asc()).limit(k))
