"""What was known about a user at each order, and how long users stay.

A user's orders run by order number, then order id.  Windows hold one user's
orders, never their lines: those are reduced to counts per order first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import stored

# A gap of so many days counts as churn; the feed caps gaps there.
CHURN_GAP = 30


def user_sequence():
    """The window over a user's orders in their order."""
    return Window.partitionBy("user_id").orderBy("order_number", "order_id")


def time_to_churn_curve(orders: DataFrame) -> DataFrame:
    """Share of users who haven't churned yet by days since their first order.

    A user churns at their first gap of 30 days or more and leaves the table on
    the day of the order before it.  The records of other users simply end:
    they count as at risk until the day of their last order, and not as churned.
    An unknown gap counts as 0 days.
    """
    w = user_sequence()
    gap = F.when(F.col("place") > 1, F.coalesce("days_since_prior_order", F.lit(0.0))).otherwise(F.lit(0.0))
    timed = orders.select("user_id", "order_number", "order_id", "days_since_prior_order", F.row_number().over(w).alias("place")).select(
        "user_id", "place", gap.alias("gap"), F.sum(gap).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("day"),
        F.sum(gap).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"))
    ends = timed.groupBy("user_id").agg(
        F.min(F.when(F.col("gap") >= CHURN_GAP, F.struct("place", "day_before"))).alias("churn"),
        F.max(F.struct("place", "day")).alias("last"))
    by_day = ends.groupBy(F.coalesce("churn.day_before", "last.day").alias("day")).agg(
        F.count("churn").alias("churned"), F.count_if(F.col("churn").isNull()).alias("censored"))
    # These windows run over one row per day.
    at_risk = by_day.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(Window.orderBy(F.desc("day"))))
    return at_risk.select("day", "at_risk", "churned", "censored", F.product(
        1 - F.col("churned") / F.col("at_risk")).over(Window.orderBy("day")).alias("survival_rate"))


def order_history_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each user's behaviour as known at every order, and the gap that followed.

    A product counts as new at the first of the user's orders that holds it, so
    the different products so far are a running sum of new ones.
    """
    baskets = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("reordered"), F.lit(0)).alias("reorders"),
        F.collect_set("product_id").alias("products"))
    placed = stored(orders.select("order_id", "user_id", "order_number", "days_since_prior_order",
                                  F.row_number().over(user_sequence()).alias("place")).join(baskets, "order_id", "left"), "placed_orders")
    new = (placed.select("user_id", "place", F.explode("products").alias("product_id"))
           .groupBy("user_id", "product_id").agg(F.min("place").alias("place"))
           .groupBy("user_id", "place").agg(F.count(F.lit(1)).alias("new_products")))
    w = Window.partitionBy("user_id").orderBy("place")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str):
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    gap = F.col("days_since_prior_order")
    products, next_gap = total("n_lines"), F.lead(gap).over(w)
    # Without lines, the number of orders with lines and that of lines are 0.
    return placed.join(new, ["user_id", "place"], "left").select(
        "order_id", "user_id", "order_number", F.col("place").cast("long").alias("orders_so_far"),
        F.avg(gap).over(so_far).alias("avg_gap_so_far"), products.alias("products_so_far"),
        total("new_products").alias("unique_products_so_far"),
        F.try_divide(products, F.count("n_lines").over(so_far)).alias("avg_basket_so_far"),
        F.try_divide(total("reorders"), products).alias("reorder_ratio_so_far"), next_gap.alias("next_gap"),
        F.when(next_gap >= CHURN_GAP, 1).when(next_gap < CHURN_GAP, 0).alias("long_gap_follows"))
