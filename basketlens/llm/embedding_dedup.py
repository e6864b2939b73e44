"""Link embeddings whose cosine reaches a threshold, by comparing tiles of vectors.

Vectors are turned so that their first coordinates carry most of the length
(principal components), sorted by the first one and cut into tiles.  For two
tiles, the products of the leading coordinates are summed first; what the rest
can add is bounded by the product of the remaining norms, so most pairs are
settled there, and only the others are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.staging import Stages
from basketlens.llm.tiles import smallest_reachable
from basketlens.llm.vectors import cut_along, matrix, number_vectors

TILE_ROWS = 5000
STEP = 16  # coordinates that are added between two checks of the bound


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes by falling variance, one per column, from all vectors."""
    size = vectors.select(F.size("vector")).first()[0]
    unit = vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("vector"))
    return PCA(k=size, inputCol="vector", outputCol="turned").fit(unit).pc.toArray()


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least the threshold."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    turned = [(x @ axes).astype(np.float32) for x in (a, b)]
    rest = [np.sqrt(np.maximum(np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1], 0)) for x in turned]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    slack = np.float32(threshold - 1e-4)  # more than single precision can lose
    for start in range(0, len(a), 500):
        part = slice(start, start + 500)
        done = min(STEP, a.shape[1])
        total = turned[0][part, :done] @ turned[1][:, :done].T
        if done < a.shape[1]:
            total += rest[0][part, done, None] * rest[1][:, done]
        i, j = np.nonzero(total >= slack)
        i += start
        total = np.einsum("ij,ij->i", turned[0][i, :done], turned[1][j, :done])
        while len(i) and done < a.shape[1]:
            step = slice(done, done + STEP)
            total = total + np.einsum("ij,ij->i", turned[0][i, step], turned[1][j, step])
            done = min(done + STEP, a.shape[1])
            left = rest[0][i, done] * rest[1][j, done] if done < a.shape[1] else 0
            able = total + left >= slack
            i, j, total = i[able], j[able], total[able]
        exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        found.append((i[exact], j[exact]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _tiled(vectors: DataFrame, axis: np.ndarray, threshold: float) -> DataFrame:
    """Add ``tile`` and ``other``: one row for each tile that a vector's tile must be compared with.

    Two unit vectors with a cosine of at least t are at most sqrt(2 - 2t)
    apart, so tiles further apart than that along the first axis have no links.
    """
    tiled, cuts = cut_along(vectors, axis, TILE_ROWS)
    starts, ends = np.array([-np.inf, *cuts]), np.array([*cuts, np.inf])
    reach = np.sqrt(2 - 2 * threshold) + 1e-6
    partners = [(k, int(np.searchsorted(ends, starts[k] - reach)), int(np.searchsorted(starts, ends[k] + reach, "right")) - 1)
                for k in range(len(starts))]
    near = vectors.sparkSession.createDataFrame(partners, "tile int, nearest int, furthest int")
    return tiled.join(F.broadcast(near), "tile").select(
        "row", "vector", "tile", F.explode(F.sequence("nearest", "furthest")).alias("other"))


def link_embeddings(table: DataFrame, key: str = "vec_id", embedding: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Return one row per row of ``table`` with the group that its links form.

    Columns: the key, ``n_links`` (other rows with a cosine of at least
    ``threshold``, in double precision), ``component_id`` (smallest key that
    links lead to, its own included) and ``kept`` (whether that is its own key).

    Vectors that are NULL, empty or zero or hold a NULL, NaN or infinite value
    link with nothing.  Shorter vectors count as filled up with zeros.  Repeated
    rows are vectors like others and link with each other; a NULL key is
    ignored in the smallest, and ``kept`` is then true for a row without links.

    The exact count of links takes time with the square of the vectors that lie
    close along the first axis, but each task returns only one row per vector.
    """
    stages = Stages(table, "embedding_dedup")
    numbered = number_vectors(table, key, embedding, stages)
    vectors = numbered.where("usable").select("row", "vector")
    links = stages.put(_links(vectors, threshold)) if vectors.limit(2).count() > 1 else table.sparkSession.createDataFrame([], _LINKS)
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("peer").alias("b")), stages)
    rows = (numbered.select("row", "id")
            .join(links.groupBy("row").agg(F.sum("links").alias("n_links")), "row", "left")
            .join(groups.withColumnRenamed("node", "row"), "row", "left"))
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    component = F.coalesce("smallest", "id")
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


_LINKS = "row bigint, links bigint, peer bigint"


def _links(vectors: DataFrame, threshold: float) -> DataFrame:
    axes = principal_axes(vectors)

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        rows, tile = group.column("row").to_numpy(), group.column("tile").to_numpy()
        values = matrix(group.column("vector"))
        left, right = (np.nonzero(tile == k.as_py())[0] for k in key)
        i, j = linked_pairs(values[left], values[right], axes, threshold)
        i, j = left[i], right[j]
        if key[0] == key[1]:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
        found = links > 0
        return pa.table({"row": rows[found], "links": links[found], "peer": rows[smallest_reachable(len(rows), i, j)][found]})

    pairs = _tiled(vectors, axes[:, 0], threshold).select(
        "row", "vector", "tile", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"))
    return pairs.groupBy("left", "right").applyInArrow(compare, _LINKS)
