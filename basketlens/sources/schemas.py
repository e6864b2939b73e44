"""Declared schemas of the five business tables."""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

# The orders feed adds the arrival time of each row.
ORDERS_FEED = T.StructType(ORDERS.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
])

AISLES = T.StructType([
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department", T.StringType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Stored table name -> declared schema.
TABLES = {
    "user_orders": ORDERS_FEED,
    "order_products_prior": ORDER_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "upload_lines": UPLOAD_LINES,
}
