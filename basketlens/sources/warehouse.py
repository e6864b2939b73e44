"""The tables that jobs write: Parquet folders under one root folder.

A table may have parts, which are subfolders named ``column=value``.  A job that writes
a part again replaces it, so a repeated run adds nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class Warehouse:
    """Parquet tables by name under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table, or one part of it (``table/column=value``), and return what was written.

        The old rows go before the new ones are computed; where that can fail, as in
        strict parsing, store the new rows first.
        """
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path, partitionBy=partition_by or [])
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_parts(self, name: str, df: DataFrame, column: str) -> None:
        """Replace those parts of a table that ``df`` has rows of; the others stay."""
        # One task per part, so that each holds one file.
        (df.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(f"{self.root}/{name}", partitionBy=[column]))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the table and return it whole."""
        df.write.mode("append").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame | None:
        """The table, or None if it was never written or has no parts yet."""
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
