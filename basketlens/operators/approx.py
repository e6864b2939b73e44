"""Approximate aggregates for fast views at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable percentile sketch (``percentile_approx``).  Both are
partial aggregates: each task builds a small sketch, and only sketches are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.features import user_lifetime_products
from basketlens.operators.profiles import order_basket_sizes

# Sketch accuracy: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _quantile_rows(df: DataFrame, value: str, probs: list[float], out: str, by=()) -> DataFrame:
    """One row per probability with the sketch's quantile of ``value``."""
    qs = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    agg = df.groupBy(*by).agg(qs.alias("q"))
    return (agg.select(*by, F.posexplode("q").alias("i", out))
            .select(*by, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
                    F.col(out).cast("long").alias(out))
            .orderBy(*by, "p"))


def approx_users_by_order_number(orders: DataFrame) -> DataFrame:
    """Approximate distinct users at each order number (never below 1)."""
    return (orders.groupBy("order_number")
            .agg(F.greatest(F.approx_count_distinct("user_id", DISTINCT_RSD), F.lit(1))
                 .cast("long").alias("approx_users"))
            .orderBy("order_number"))


def approx_basket_size_quantiles(lines: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of basket size over the orders of the lines."""
    return _quantile_rows(order_basket_sizes(lines), "basket_size", list(probs), "basket_size")


def approx_clv_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approximate deciles of lifetime products per user."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return _quantile_rows(user_lifetime_products(orders, lines), "lifetime_products", probs,
                          "lifetime_products")


def approx_gap_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate gap quartiles per day of week, plus one overall row with a NULL day.

    A rollup computes both levels in one aggregation; orders with a NULL day
    only count in the overall row.
    """
    gap = F.col("days_since_prior_order")
    rolled = (orders.rollup("order_dow").agg(
        F.grouping("order_dow").alias("overall"),
        F.count(gap).alias("n_gaps"),
        F.percentile_approx(gap, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q")))
    keep = (F.col("overall") == 1) | F.col("order_dow").isNotNull()
    return (rolled.where(keep & (F.col("n_gaps") > 0))
            .select(F.when(F.col("overall") == 0, F.col("order_dow")).alias("order_dow"), "n_gaps",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
            .orderBy(F.col("order_dow").asc_nulls_last()))


def approx_top_products(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Products on more than ``phi`` of all lines, with their line counts.

    One scan with map-side partial counts: each task reduces its lines to at
    most one row per product before the shuffle, so the hot product costs no
    more than any other.  The threshold is taken over the per-product table.
    """
    counts = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("approx_lines")))
    total = F.sum("approx_lines").over(Window.partitionBy())
    return (counts.select("product_id", "approx_lines", total.alias("_n"))
            .where(F.col("approx_lines") > F.col("_n") * phi)
            .select("product_id", "approx_lines"))


def approx_distinct_products_by_department(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate distinct products bought per department of catalogued lines."""
    catalogue = products.select("product_id", "department_id")
    return (lines.join(catalogue, "product_id", "inner").groupBy("department_id")
            .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).cast("long").alias("approx_products")))
