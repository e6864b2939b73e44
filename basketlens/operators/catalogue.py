"""Comparing two versions of the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES = {"product_name": "name", "aisle_id": "aisle_id", "department_id": "department_id"}


def catalogue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products added, removed or changed between two catalogues, with both versions of their values.

    Values are compared exactly, and two NULLs are equal.
    """
    def version(products: DataFrame, name: str) -> DataFrame:
        return products.select("product_id", F.lit(True).alias(name), *[F.col(c).alias(f"{name}_{short}") for c, short in VALUES.items()])

    both = version(old, "old").join(version(new, "new"), "product_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
    for short in VALUES.values():
        change = change.when(~F.col(f"old_{short}").eqNullSafe(F.col(f"new_{short}")), "changed")
    return both.withColumn("change", change).where("change is not null").select(
        "product_id", "change", *[f"{name}_{short}" for short in VALUES.values() for name in ("old", "new")])
