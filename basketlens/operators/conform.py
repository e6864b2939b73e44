"""Conforming the raw orders feed: schema, first-arrival dedupe, key audits.

The feed re-sends orders (exact repeats and later copies with changed
values), so every analysis starts from :func:`clean_orders`: one row per
order_id, the first arrival, minus rows without a user or an order number.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.schemas import ORDERS_FEED

ORDER_COLUMNS = [f.name for f in ORDERS_FEED.fields]


def conform_schema(df: DataFrame, schema=ORDERS_FEED) -> DataFrame:
    """Give ``df`` the declared column order and types; values are not altered."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Conformed(NamedTuple):
    rows: DataFrame       # rows with a user and an order number, declared types
    rejected: DataFrame   # order_id, n_rows of rows lacking either key


def conform_orders(raw: DataFrame) -> Conformed:
    """Split the feed into conformed rows and a report of rejected keys.

    Repeated rows stay repeated; a row lacking ``user_id`` or
    ``order_number`` is never kept and is counted per order_id in ``rejected``.
    """
    typed = conform_schema(raw)
    has_keys = F.col("user_id").isNotNull() & F.col("order_number").isNotNull()
    rows = typed.where(has_keys)
    rejected = (typed.where(~has_keys).groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("n_rows")))
    return Conformed(rows, rejected)


def _first_arrival_key(columns: list[str]):
    """Ordering struct: earliest loaded_at, then the other columns, NULLs last.

    Each value is preceded by its NULL flag so that a NULL sorts after every
    value; the struct's fields are compared left to right by ``min``.
    """
    parts = []
    for i, c in enumerate(columns):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)


def dedupe_orders(raw: DataFrame) -> DataFrame:
    """One row per order_id: the earliest-loaded row, ties to the smallest columns.

    A grouped ``min`` over an ordering struct is a partial aggregate: each
    task keeps only its first arrival per order before the shuffle, so
    re-sends cost no shuffle volume and no order is collected whole.
    Columns beyond the declared ones (such as a row's source) are carried
    along and only break ties last.
    """
    extra = [c for c in raw.columns if c not in ORDER_COLUMNS]
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDERS_FEED.fields], *extra)
    ordering = ["loaded_at"] + [c for c in ORDER_COLUMNS if c not in ("order_id", "loaded_at")] + extra
    first = (typed.groupBy("order_id")
             .agg(F.min(_first_arrival_key(ordering)).alias("first")))
    picked = {c: F.col(f"first.v{i}") for i, c in enumerate(ordering)}
    return first.select(F.col("order_id"), *[picked[c].alias(c) for c in ORDER_COLUMNS[1:] + extra])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Deduplicated orders that have both a user and an order number."""
    return dedupe_orders(raw).where(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())


def primary_key_violations(df: DataFrame, keys=("order_id",)) -> DataFrame:
    """Keys carried by two or more rows, with the number of rows carrying them."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and n_rows, every stored row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_integrity_audit(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of lines with an unknown order, an unknown product, and verbatim repeats.

    ``orders`` should already hold one row per order_id.  Both lookups are
    left joins against key-only projections.  Repeats are counted by grouping
    whole lines: each group adds its size minus one, so no line is compared
    with another.
    """
    order_keys = orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    product_keys = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    flagged = (lines.join(order_keys, "order_id", "left")
               .join(product_keys, "product_id", "left"))
    lookups = flagged.agg(
        F.count_if(F.col("_o").isNull()).alias("unknown_order"),
        F.count_if(F.col("_p").isNull()).alias("unknown_product"),
    ).select(F.explode(F.array(
        F.struct(F.lit("unknown_order").alias("issue"), F.col("unknown_order").alias("n_lines")),
        F.struct(F.lit("unknown_product").alias("issue"), F.col("unknown_product").alias("n_lines")),
    )).alias("r")).select("r.issue", "r.n_lines")
    repeats = (lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
               .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("n_lines"))
               .select(F.lit("repeated_line").alias("issue"), "n_lines"))
    return (lookups.unionByName(repeats)
            .select("issue", F.col("n_lines").cast("long").alias("n_lines")))


def order_number_gap_audit(orders: DataFrame) -> DataFrame:
    """Users whose order numbers skip values or repeat.

    missing_numbers counts integers 1..max that the user never used:
    ``max - (distinct numbers within 1..max)``.
    """
    per_user = orders.groupBy("user_id").agg(
        F.max("order_number").alias("max_order_number"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("order_number").alias("distinct_numbers"),
        F.count_distinct(F.when(F.col("order_number") >= 1, F.col("order_number"))).alias("in_range"),
    )
    out = per_user.select(
        "user_id", "max_order_number", "n_orders",
        (F.greatest(F.col("max_order_number"), F.lit(0)).cast("long") - F.col("in_range")).alias("missing_numbers"),
        (F.col("n_orders") - F.col("distinct_numbers")).alias("repeated_numbers"),
    )
    return out.where((F.col("missing_numbers") > 0) | (F.col("repeated_numbers") > 0))
