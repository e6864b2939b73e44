"""Continuous ingest of uploaded CSV files into the orders and lines tables.

Upload text lines arrive as a file stream.  The files of each micro-batch are
applied by the same :class:`UploadApplier` as in the batch job, which
records every applied file, so a replayed micro-batch or a restart applies
nothing twice.  Catalogue files are not applied here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.uploads import UploadApplier
from basketlens.sources import uploads as U
from basketlens.sources.schemas import UPLOAD_LINES
from basketlens.sources.warehouse import Warehouse
from basketlens.streaming.tiles import read_stream, run_until_caught_up

_APPLIED_FILES = (U.ORDERS_FILE, U.LINES_FILE)


def stream_upload_ingest(spark: SparkSession, upload_table: str, warehouse: Warehouse,
                         base_orders_raw: DataFrame, base_lines: DataFrame,
                         files_per_batch: int | None = None) -> DataFrame:
    """Apply every upload file that has arrived, each exactly once, and report the counts."""
    applier = UploadApplier(warehouse, base_orders_raw, base_lines)

    def handle(batch: DataFrame, epoch: int) -> None:
        uploads = batch.where(U.base_name(F.col("file_name")).isin(*_APPLIED_FILES))
        applier.apply(uploads)

    stream = read_stream(spark, upload_table, UPLOAD_LINES, files_per_batch)
    run_until_caught_up(stream, handle, f"{warehouse.root}/_ingest_checkpoint")
    return applier.report()
