"""Basket sizes, lifetime-value distributions and product/category volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.ratios import r4
from basketlens.operators.features import user_lifetime_products
from basketlens.operators.profiles import order_basket_sizes


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders per basket size and their share of all orders of the lines (4 places).

    The total is summed over the size histogram, whose length is the number
    of distinct basket sizes.
    """
    hist = order_basket_sizes(lines).groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return (hist.select("basket_size", "orders", r4(F.col("orders"), total).alias("share"))
            .orderBy("basket_size"))


def clv_distribution(orders: DataFrame, lines: DataFrame, bin_width: int = 10) -> DataFrame:
    """Users per bin of lifetime products."""
    lp = user_lifetime_products(orders, lines)
    bin_start = (F.floor(F.col("lifetime_products") / bin_width) * bin_width).cast("long")
    return (lp.groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("users"))
            .orderBy("bin_start"))


def clv_concentration(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For each lifetime total v: users at v, and shares of users and items at or above v."""
    hist = (user_lifetime_products(orders, lines).groupBy("lifetime_products")
            .agg(F.count(F.lit(1)).alias("users")))
    down = (Window.orderBy(F.col("lifetime_products").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everyone = Window.partitionBy()
    items = F.col("lifetime_products") * F.col("users")
    return (hist.select(
        "lifetime_products", "users",
        r4(F.sum("users").over(down), F.sum("users").over(everyone)).alias("cum_user_share"),
        r4(F.sum(items).over(down), F.sum(items).over(everyone)).alias("cum_product_share"))
        .orderBy("lifetime_products"))


def product_popularity(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, buying orders, buying users and reorder share for every product bought.

    Ranking is a window over the per-product table, one row per product.
    """
    bought = lines.where(F.col("product_id").isNotNull())
    users = (bought.join(orders.select("order_id", "user_id"), "order_id", "left"))
    stats = users.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
        F.count("reordered").alias("known_reordered"),
    )
    names = products.select("product_id", "product_name")
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("product_id")))
    return (stats.join(names, "product_id", "left").select(
        rank.alias("rank"), "product_id", "product_name", "lines", "orders", "users",
        F.when(F.col("known_reordered") > 0,
               F.col("reordered_lines") / F.col("known_reordered")).alias("reorder_share")))


def department_reorder_rates(lines: DataFrame, products: DataFrame, aisles: DataFrame,
                             departments: DataFrame) -> DataFrame:
    """Lines, reordered lines and reorder rate per (department, aisle), with names."""
    catalogue = products.select("product_id", "department_id", "aisle_id")
    grouped = (lines.join(catalogue, "product_id", "inner")
               .groupBy("department_id", "aisle_id").agg(
                   F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
                   F.count("reordered").alias("known")))
    return (grouped
            .join(departments.select("department_id", "department"), "department_id", "left")
            .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
            .select("department_id", "aisle_id", "department", "aisle", "lines", "reordered_lines",
                    F.when(F.col("known") > 0, F.col("reordered_lines") / F.col("known")).alias("reorder_rate")))
