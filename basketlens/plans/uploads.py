"""Applying uploads to the orders and lines tables, each file exactly once.

Each run writes its rows as a part of its own in every table.  The part of
``upload_runs``, which names the files that it applied, comes last: only runs that
have it count.  A run that was stopped before is simply repeated and replaces its
parts.  Lines whose order hasn't arrived yet wait for it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.joins import rows_not_in
from basketlens.operators.conform import clean_orders
from basketlens.session import stored
from basketlens.sources import uploads as U
from basketlens.sources.schemas import ORDER_LINES, ORDERS_FEED, UPLOAD_LINES
from basketlens.sources.warehouse import Warehouse

FEED_COLUMNS = [f.name for f in ORDERS_FEED.fields]
LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]
_SCHEMA = {f.name: f for f in [*ORDERS_FEED.fields, *ORDER_LINES.fields, *UPLOAD_LINES.fields, T.StructField("reason", T.StringType())]}

_RUNS = "files array<string>, orders_records bigint, orders_inserted bigint, lines_inserted bigint, run int"


class Merged(NamedTuple):
    orders: DataFrame      # one row per order_id, with source 'table' or 'upload'
    quarantine: DataFrame  # upload records rejected for a missing key


def _with_source(existing: DataFrame) -> DataFrame:
    return existing if "source" in existing.columns else existing.withColumn("source", F.lit("table"))


def incoming_orders(uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid first records, quarantined records, all parsed records) of orders uploads."""
    parsed = U.parse_orders(uploads)
    has_keys = F.col("user_id").isNotNull() & F.col("order_number").isNotNull()
    valid = parsed.orders.where(has_keys)
    missing = (parsed.orders.where(~has_keys)
               .select("file_name", "line_no", F.lit(None).cast("string").alias("line"),
                       F.lit("no user_id or order_number").alias("reason")))
    return valid, parsed.quarantine.unionByName(missing), parsed.records


def merge_order_upload(existing_raw: DataFrame, uploads: DataFrame) -> Merged:
    """Existing orders plus upload records whose order_id is new; existing rows never change."""
    existing = clean_orders(_with_source(existing_raw))
    valid, quarantine, _ = incoming_orders(uploads)
    new = (rows_not_in(valid, existing, ["order_id"])
           .select("order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
                   "days_since_prior_order", F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                   F.lit("upload").alias("source")))
    return Merged(existing.select(*FEED_COLUMNS, "source").unionByName(new), quarantine)


class UploadApplier:
    """Applies upload files to base orders and lines tables, recording each file."""

    def __init__(self, warehouse: Warehouse, base_orders_raw: DataFrame, base_lines: DataFrame):
        self.warehouse = warehouse
        self.spark: SparkSession = warehouse.spark
        self.base_orders = warehouse.read("base_orders")
        if self.base_orders is None:
            # Written once and reused by later runs.
            self.base_orders = warehouse.write("base_orders", clean_orders(base_orders_raw).select(*FEED_COLUMNS))
        self.base_lines = base_lines

    def runs(self) -> DataFrame:
        """One row per finished run: its files and counts."""
        found = self.warehouse.read("upload_runs")
        return self.spark.createDataFrame([], _RUNS) if found is None else found

    def _last_run(self) -> int:
        return self.runs().agg(F.max("run")).first()[0] or 0

    def _rows(self, table: str, columns: list[str]) -> DataFrame:
        """What the finished runs have written to a table."""
        found, last = self.warehouse.read(table), self._last_run()
        if found is None:
            return self.spark.createDataFrame([], T.StructType([_SCHEMA[c] for c in columns]))
        return found.where(F.col("run") <= last).select(*columns)

    def orders(self) -> DataFrame:
        """Orders after every applied file."""
        return self.base_orders.unionByName(self.inserted_orders())

    def inserted_orders(self) -> DataFrame:
        """Orders inserted by the applied files (none of them is a base order)."""
        return self._rows("inserted_orders", FEED_COLUMNS)

    def lines(self) -> DataFrame:
        """Lines after every applied file."""
        return self.base_lines.unionByName(self._rows("inserted_lines", LINE_COLUMNS))

    def quarantine(self) -> DataFrame:
        """Orders records that were rejected for a malformed field or a missing key."""
        return self._rows("orders_quarantine", ["file_name", "line_no", "line", "reason"])

    def apply(self, uploads: DataFrame) -> list[str]:
        """Apply every file of ``uploads`` that hasn't been applied yet, all in one pass.

        A record is new when its order_id is neither in the orders nor on any
        record of an earlier file.  Lines are inserted once their order has been
        inserted, by this run or an earlier one; those of unknown orders wait.
        """
        done = self.runs().select(F.explode("files").alias("file_name"))
        uploads = uploads.join(done, "file_name", "left_anti")
        files = sorted(r["file_name"] for r in uploads.select("file_name").distinct().collect())
        if not files:
            return []
        last = self._last_run()

        def write(table: str, df: DataFrame) -> DataFrame:
            return self.warehouse.write(f"{table}/run={last + 1}", df)

        # Parsed once and stored, so what follows reads the parsed rows instead of parsing the text again.
        records = stored(U.parse_order_records(uploads), "upload_records")
        has_keys = F.col("user_id").isNotNull() & F.col("order_number").isNotNull()
        write("orders_quarantine", records.where(F.col("order_id").isNull() | ~has_keys).select(
            "file_name", "line_no", "line", F.when(F.col("order_id").isNull(), "no valid order_id")
            .otherwise("no user_id or order_number").alias("reason")))
        known = self.orders().select("order_id").unionByName(self._rows("upload_keys", ["order_id"]))
        keys = write("upload_keys", records.where(F.col("order_id").isNotNull()).select("order_id").distinct())
        before = self.inserted_orders().select("order_id")
        valid = U.first_record_per_order(records.drop("line")).where(has_keys)
        inserted = write("inserted_orders", rows_not_in(valid, known, ["order_id"]).select(
            "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
            "days_since_prior_order", F.lit(None).cast("timestamp_ntz").alias("loaded_at")))

        lines = U.parse_order_lines(uploads).select(*LINE_COLUMNS)
        waiting = self.warehouse.read(f"waiting_lines/run={last}")
        lines = stored(lines if waiting is None else lines.unionByName(waiting), "upload_lines")
        ours = inserted.select("order_id").unionByName(before)
        added = write("inserted_lines", lines.join(ours, "order_id", "left_semi").select(*LINE_COLUMNS))
        # An order that is known but wasn't inserted here never will be.
        write("waiting_lines", rows_not_in(lines, known.unionByName(keys), ["order_id"]))
        write("upload_runs", self.spark.createDataFrame(
            [(files, records.count(), inserted.count(), added.count())], _RUNS.rsplit(",", 1)[0]))
        return files

    def report(self) -> DataFrame:
        """Rows before, inserted, rejected and after for both tables."""
        totals = self.runs().agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
            "orders_records", "orders_inserted", "lines_inserted")]).first()
        orders_before, lines_before = self.base_orders.count(), self.base_lines.count()
        orders_in, lines_in = totals["orders_inserted"], totals["lines_inserted"]
        rows = [
            ("user_orders", orders_before, orders_in, totals["orders_records"] - orders_in, orders_before + orders_in),
            ("order_products_prior", lines_before, lines_in, 0, lines_before + lines_in),
        ]
        return self.spark.createDataFrame(
            rows, "table_name string, rows_before bigint, rows_inserted bigint, rows_rejected bigint, "
                  "rows_after bigint")


def apply_upload_batch(warehouse: Warehouse, base_orders_raw: DataFrame, base_lines: DataFrame,
                       uploads: DataFrame) -> DataFrame:
    """Apply all upload files exactly once and report the row counts."""
    applier = UploadApplier(warehouse, base_orders_raw, base_lines)
    applier.apply(uploads)
    return applier.report()
