"""Report jobs: retention report, order facts, recommendations and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import affinity, baskets, lifetable, sequences
from basketlens.operators.conform import clean_orders, conform_orders
from basketlens.operators.sequences import running_gap
from basketlens.session import stored
from basketlens.sources.warehouse import Warehouse


def build_retention_report(warehouse: Warehouse, orders_raw: DataFrame) -> DataFrame:
    """Write the retention tables and the side-by-side report."""
    orders = stored(clean_orders(orders_raw), "clean_orders")
    tables = {
        "retention_curve": lifetable.retention_curve(orders),
        "lifespan_distribution": lifetable.lifespan_distribution(orders),
        "lifecycle_funnel": lifetable.lifecycle_funnel(orders),
        "survival_hazard_table": lifetable.survival_hazard_table(orders),
        "hazard_percent": lifetable.hazard_percent(orders),
        "orders_rejected": conform_orders(orders_raw).rejected,
        "retention_report": lifetable.retention_report(orders),
    }
    written = {name: warehouse.write(name, df) for name, df in tables.items()}
    return written["retention_report"].orderBy("order_level")


def order_facts(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with basket size, distinct products, reorders and unknown lines.

    Lines are reduced per order before they meet the orders.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    per_order = (lines.join(known, "product_id", "left").groupBy("order_id").agg(
        F.count("product_id").alias("basket_size"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.coalesce(F.sum("reordered"), F.lit(0)).cast("long").alias("reordered_items"),
        F.count_if(F.col("_known").isNull()).alias("unknown_product_lines")))
    days = running_gap(F.coalesce("days_since_prior_order", F.lit(0.0)))
    counts = ["basket_size", "distinct_products", "reordered_items", "unknown_product_lines"]
    return (orders.select("order_id", "user_id", "order_number", "order_hour_of_day", "days_since_prior_order",
                          days.alias("cumulative_days"))
            .join(per_order, "order_id", "left")
            .select("order_id", "user_id", "order_number", "order_hour_of_day", "days_since_prior_order",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                    "cumulative_days"))


def build_order_facts(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Write the order facts table and the orphan lines (lines of unknown orders)."""
    orders = stored(clean_orders(orders_raw), "clean_orders")
    warehouse.write("orphan_lines", lines.join(orders.select("order_id"), "order_id", "left_anti"))
    return warehouse.write("order_facts", order_facts(orders, lines, products))


def with_product_names(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Attach both catalogue names to recommendation rows (NULL when uncatalogued)."""
    names = products.select("product_id", "product_name")
    partner = names.select(F.col("product_id").alias("recommended_id"),
                           F.col("product_name").alias("recommended_name"))
    return (recs.join(names, "product_id", "left").join(partner, "recommended_id", "left")
            .select("product_id", "product_name", "recommended_id", "recommended_name", "pair_orders",
                    "confidence", "rank"))


def build_recommendations(warehouse: Warehouse, lines: DataFrame, products: DataFrame, k: int = 5,
                          min_orders: int = 2) -> DataFrame:
    """Write the pairs table, then rank partners from it and replace the recommendation table."""
    baskets = stored(affinity.order_baskets(lines), "baskets")
    pairs = stored(affinity.pair_counts(baskets, min_orders), "pairs")
    warehouse.write("product_pairs", affinity.named_pairs(pairs))
    best = affinity.recommendations_from_pairs(pairs, affinity.product_support(baskets), k)
    return warehouse.write("recommendations", with_product_names(best, products))


def chart_series(orders: DataFrame, lines: DataFrame, top_pairs: int = 20) -> DataFrame:
    """The five chart series in long form: chart, x, x2, y."""
    def series(name: str, df: DataFrame, x: str, y: str, x2: str | None = None) -> DataFrame:
        return df.select(F.lit(name).alias("chart"), F.col(x).cast("long").alias("x"),
                         (F.col(x2) if x2 else F.lit(None)).cast("long").alias("x2"),
                         F.col(y).cast("double").alias("y"))

    pairs = (affinity.product_pairs(lines)
             .orderBy(F.col("pair_orders").desc(), "product_a", "product_b").limit(top_pairs))
    return (series("retention_curve", lifetable.retention_curve(orders), "order_number", "retention_rate")
            .unionByName(series("basket_distribution", baskets.basket_size_distribution(lines),
                                "basket_size", "orders"))
            .unionByName(series("orders_by_hour", sequences.orders_by_hour(orders), "order_hour_of_day", "orders"))
            .unionByName(series("clv_distribution", baskets.clv_distribution(orders, lines, 10),
                                "bin_start", "users"))
            .unionByName(series("product_pairs", pairs, "product_a", "pair_orders", "product_b")))


def export_chart_series(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Write the chart series, one folder per chart, and return them."""
    orders = stored(clean_orders(orders_raw), "clean_orders")
    return warehouse.write("chart_series", chart_series(orders, lines), ["chart"])
