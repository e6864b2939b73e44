"""Read a column of embeddings into a numbered table of usable vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages


def number_vectors(table: DataFrame, key: str, embedding: str, stages: Stages, *kept: str) -> DataFrame:
    """Store ``row``, ``id``, ``usable``, ``vector`` and the ``kept`` columns for every row of ``table``.

    ``row`` numbers the rows, since keys may repeat or be NULL.  A vector is
    usable unless it is NULL, empty or zero, or holds a NULL, infinite or NaN.
    Shorter vectors are filled up with zeros to the length of the longest.
    """
    values = table[embedding].cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))
    numbered = stages.put(table.select(F.monotonically_increasing_id().alias("row"), table[key].cast("bigint").alias("id"),
                                       usable.alias("usable"), F.when(usable, table[embedding]).alias("vector"), *kept))
    sizes = numbered.where("usable").agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] == sizes[1]:
        return numbered
    zero = F.lit(0).cast(numbered.schema["vector"].dataType.elementType)
    return numbered.withColumn("vector", F.concat("vector", F.array_repeat(zero, F.lit(sizes[1]) - F.size("vector"))))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def cut_along(vectors: DataFrame, axis: np.ndarray, rows: int) -> tuple[DataFrame, list[float]]:
    """Add ``tile``: tiles of about ``rows`` vectors that follow each other along an axis, and where they meet.

    The place of a vector is that of its unit vector.
    """
    along = F.aggregate(F.zip_with("vector", F.lit(axis.tolist()), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    # A trifle by row number spreads equal vectors over tiles.
    spread = F.pmod(F.xxhash64("row"), F.lit(1_000_000)) * 1e-15
    placed = vectors.withColumn("along", along / length + spread)
    parts = -(-vectors.count() // rows)
    if parts < 2:
        return vectors.withColumn("tile", F.lit(0)), []
    cuts = sorted(set(placed.approxQuantile("along", [k / parts for k in range(1, parts)], 0.1 / parts)))
    numbered = Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="along", outputCol="tile").transform(placed)
    return numbered.drop("along").withColumn("tile", F.col("tile").cast("int")), cuts
