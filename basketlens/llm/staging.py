"""Cut lineage by writing an intermediate table to the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import run_folder

# Rows of up to a few longs that may be sent to every executor (about 16 MB).
BROADCAST_ROWS = 500_000
# Has Spark delete a query's shuffle files when it ends.  Otherwise they stay until garbage is collected, and those of all steps add up.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stages:
    """The written tables of one run; a lost executor never loses their rows."""

    def __init__(self, df: DataFrame, job: str):
        self.spark = df.sparkSession
        self.folder = run_folder(self.spark, job)
        self.written = 0
        self.open: list[str] = []

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table in its place."""
        self.written += 1
        path = f"{self.folder}/{self.written:03d}"
        before = self.spark.conf.get(DROP_SHUFFLES, None)
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(DROP_SHUFFLES)
            else:
                self.spark.conf.set(DROP_SHUFFLES, before)
        self.open.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self, keep: int = 0) -> None:
        """Empty the tables written so far but the last ``keep``, which frees their disk space.

        What was returned for them must no longer be read.
        """
        last = len(self.open) - keep
        for path in self.open[:last]:
            self.spark.range(0).write.mode("overwrite").parquet(path)
        self.open = self.open[last:]


def small_side(stored: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if its row count allows it.

    The count comes from the Parquet footers.  A larger table is returned as it
    is, and the join shuffles both sides.
    """
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def large_side(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the input, so that a join sorts both sides.

    Spark judges a stored table by its compressed size.  One of a few MB may
    take a hundred times that in memory, and would be sent to every executor.
    """
    return df.hint("merge")
