"""Counts for a dashboard that filters by department, weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["all_departments", "department_id", "order_dow", "order_hour_of_day"]


def dashboard_cube(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, reorders, orders and users for every choice of the three values, totals included.

    An ``all_`` column is true where its value is left out.  NULL beside false is a
    value of its own: products without a catalogue row, or orders without a time.

    An order has one weekday and hour but many departments, so it gives one row per
    department and one for all of them.  Different orders are then plain row counts,
    and users are counted after a grouping by user, without sets of keys.
    """
    departments = products.select("product_id", "department_id")
    per_department = lines.join(departments, "product_id", "left").groupBy("order_id", "department_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reordered") == 1).alias("reordered_lines"))
    timed = per_department.join(orders.select("order_id", "user_id", "order_dow", "order_hour_of_day"), "order_id")
    whole = timed.groupBy("order_id", "user_id", "order_dow", "order_hour_of_day").agg(
        F.sum("lines").alias("lines"), F.sum("reordered_lines").alias("reordered_lines"))
    rows = timed.withColumn("all_departments", F.lit(False)).unionByName(
        whole.withColumn("all_departments", F.lit(True)).withColumn("department_id", F.lit(None).cast("int")))
    user = ["all_departments", "department_id", "user_id"]
    per_user = rows.groupingSets(
        [[*user, "order_dow", "order_hour_of_day"], [*user, "order_dow"], [*user, "order_hour_of_day"], user],
        *CELL, "user_id").agg(
        F.grouping("order_dow").cast("boolean").alias("all_dows"), F.grouping("order_hour_of_day").cast("boolean").alias("all_hours"),
        F.sum("lines").alias("lines"), F.sum("reordered_lines").alias("reordered_lines"), F.count(F.lit(1)).alias("orders"))
    return per_user.groupBy("all_departments", "all_dows", "all_hours", *CELL[1:]).agg(
        F.sum("lines").alias("lines"), F.sum("reordered_lines").alias("reordered_lines"),
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("users"))
