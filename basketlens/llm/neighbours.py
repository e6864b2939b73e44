"""Approximate nearest neighbours by inner product on a graph of neighbours.

NN-descent builds the graph: every vector starts with its best neighbours within
a few tiles and looks at the neighbours of its neighbours until hardly any list
changes.  A query then walks the graph greedily with a wide list.  Both are the same
step for many lists at once: expand the list's new members, score what they are linked
to, keep the best.  Equal vectors are one node, so that copies don't fill the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages
from basketlens.llm.vectors import cut_along, matrix, number_vectors

DEGREE = 16  # neighbours kept for each vector, and as many that it is a neighbour of
TILE_ROWS = 2000
BLOCK_ROWS = 10_000  # vectors that one task scores against
SETTLED = 0.05  # the descent ends when a pass changes a smaller share of the neighbours
WIDTH = 400  # length of a query's list
ENTRIES = 32  # vectors from all over the table where every query starts too

_LIST = "owner bigint, nodes array<bigint>, scores array<double>, fresh array<boolean>"


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], kind))


def _best(nodes: np.ndarray, scores: np.ndarray, fresh: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The best ``width`` distinct nodes; one that was expanded before doesn't become fresh again."""
    order = np.lexsort((fresh, nodes))
    nodes, scores, fresh = nodes[order], scores[order], fresh[order]
    first = np.concatenate([[True], nodes[1:] != nodes[:-1]]) if len(nodes) else np.zeros(0, bool)
    nodes, scores, fresh = nodes[first], scores[first], fresh[first]
    order = np.lexsort((nodes, -scores))[:width]
    return nodes[order], scores[order], fresh[order]


def _merge(parts: DataFrame, width: int) -> DataFrame:
    """One list per owner from several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for lists in zip(*(batch.column(name) for name in ("nodes", "scores", "fresh"))):
                flat = [x.values.flatten().to_numpy(zero_copy_only=False) for x in lists]
                merged.append(_best(*flat, width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("owner"), *(_lists([m[k] for m in merged], kind)
                                          for k, kind in enumerate((pa.int64(), pa.float64(), pa.bool_())))],
                names=["owner", "nodes", "scores", "fresh"])

    return parts.groupBy("owner").agg(*[F.collect_list(c).alias(c) for c in ("nodes", "scores", "fresh")]).mapInArrow(run, _LIST)


def _first_lists(vectors: DataFrame, stages: Stages) -> DataFrame:
    """Each vector's best neighbours within its tiles along two random axes."""
    size = vectors.select(F.size("vector")).first()[0]

    def within(group: pa.Table) -> pa.Table:
        rows, values = group.column("row").to_numpy(), matrix(group.column("vector"))
        found = []
        for start in range(0, len(rows), 500):
            scores = values[start:start + 500] @ values.T
            own = np.arange(len(scores))
            scores[own, own + start] = -np.inf
            count = min(DEGREE, len(rows) - 1)
            best = np.argpartition(-scores, max(count - 1, 0), axis=1)[:, :count]
            found += [(rows[b], s[b], np.ones(count, bool)) for b, s in zip(best, scores)]
        return pa.table([pa.array(rows), *(_lists([f[k] for f in found], kind)
                                           for k, kind in enumerate((pa.int64(), pa.float64(), pa.bool_())))],
                        names=["owner", "nodes", "scores", "fresh"])

    axes = np.random.default_rng(0).normal(size=(2, size))
    parts = [cut_along(vectors, axis, TILE_ROWS)[0].groupBy("tile").applyInArrow(within, _LIST) for axis in axes]
    return stages.put(_merge(parts[0].unionByName(parts[1]), DEGREE))


def _linked(lists: DataFrame) -> DataFrame:
    """``node`` and ``peers``: a node's neighbours and the best of those whose neighbour it is.

    A node that very many others are near to is reduced in parts first.
    """
    edges = lists.select("owner", F.explode(F.arrays_zip("nodes", "scores")).alias("e")).select(
        F.col("e.nodes").alias("node"), F.struct(F.col("e.scores").alias("score"), F.col("owner")).alias("from"))

    def best(found: Column) -> Column:
        return F.slice(F.sort_array(found, asc=False), 1, DEGREE)

    parts = edges.groupBy("node", F.pmod(F.xxhash64("from.owner"), F.lit(64)).alias("part")).agg(
        best(F.collect_list("from")).alias("from"))
    back = parts.groupBy("node").agg(best(F.flatten(F.collect_list("from"))).alias("from"))
    return lists.select(F.col("owner").alias("node"), "nodes").join(back, "node", "left").select(
        "node", F.array_union("nodes", F.coalesce("from.owner", F.array().cast("array<bigint>"))).alias("peers"))


def _expand(lists: DataFrame, links: DataFrame, vectors: DataFrame, blocks: int, width: int, stages: Stages) -> DataFrame:
    """Score what the fresh members of each list are linked to, and keep the best ``width``."""
    fresh = F.filter(F.arrays_zip("nodes", "fresh"), lambda x: x["fresh"])
    wanted = lists.select("owner", F.explode(fresh["nodes"]).alias("node")).join(links, "node").groupBy("owner").agg(
        F.collect_list("peers").alias("peers"))
    floor = F.when(F.size("scores") >= width, F.element_at("scores", -1)).otherwise(F.lit(float("-inf")))
    wanted = wanted.join(lists.select("owner", floor.alias("floor")), "owner").join(
        vectors.select(F.col("row").alias("owner"), "vector"), "owner")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, blocks_of, asked = [], [], []
            for i, (owner, peers) in enumerate(zip(batch.column("owner").to_pylist(), batch.column("peers"))):
                peers = np.unique(peers.values.flatten().to_numpy())
                peers = peers[peers != owner]
                block = peers % blocks
                for b in np.unique(block):
                    rows.append(i)
                    blocks_of.append(b)
                    asked.append(peers[block == b])
            dealt = batch.select(["owner", "floor", "vector"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(blocks_of, pa.int64()), *dealt.columns, _lists(asked, pa.int64())],
                                             names=["block", "owner", "floor", "vector", "asked"])

    def score(asking: pa.Table, stored: pa.Table) -> pa.Table:
        rows, values = stored.column("row").to_numpy(), matrix(stored.column("vector"))
        order = np.argsort(rows)
        rows, values = rows[order], values[order]
        nodes, sizes, scores = [], [], []
        for start in range(0, len(asking), 50):
            batch = asking.slice(start, 50).combine_chunks()
            asked = batch.column("asked").chunk(0)
            query = np.repeat(np.arange(len(batch)), asked.value_lengths().to_numpy())
            node = asked.flatten().to_numpy()
            score = np.einsum("ij,ij->i", values[np.searchsorted(rows, node)], matrix(batch.column("vector"))[query])
            # A list that is full takes only what is better than its last entry.
            good = score >= batch.column("floor").to_numpy()[query]
            nodes.append(node[good])
            scores.append(score[good])
            sizes.append(np.bincount(query[good], minlength=len(batch)))
        offsets = pa.array(np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32))
        found = [pa.array(np.concatenate([np.zeros(0, t), *x])) for t, x in ((np.int64, nodes), (np.float64, scores))]
        found.append(pa.array(np.ones(len(found[0]), bool)))
        return pa.table([asking.column("owner"), *(pa.ListArray.from_arrays(offsets, x) for x in found)],
                        names=["owner", "nodes", "scores", "fresh"])

    kind = vectors.schema["vector"].dataType.simpleString()
    asked = wanted.mapInArrow(deal, f"block bigint, owner bigint, floor double, vector {kind}, asked array<bigint>")
    scored = asked.groupBy("block").cogroup(vectors.groupBy(F.pmod("row", F.lit(blocks)).alias("block"))).applyInArrow(score, _LIST)
    old = lists.withColumn("fresh", F.transform("fresh", lambda x: F.lit(False)))
    return stages.put(_merge(old.unionByName(scored), width))


def _fresh_share(lists: DataFrame) -> float:
    """The share of neighbours that the last step has found."""
    fresh = F.size(F.filter("fresh", lambda x: x))
    return lists.select(F.try_divide(F.sum(fresh), F.sum(F.size("fresh")))).first()[0] or 0.0


def _entry_lists(vectors: DataFrame, asking: DataFrame) -> DataFrame:
    """A list of the same few nodes for each query.  They lead out of tight groups, which are linked to themselves only."""
    entries = vectors.orderBy(F.xxhash64("row")).limit(ENTRIES).toArrow()
    rows, values = entries.column("row").to_numpy(), matrix(entries.column("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum("ik,jk->ij", matrix(batch.column("vector")), values)
            others = [rows != owner for owner in batch.column("row").to_numpy()]
            found = [[rows[o] for o in others], [s[o] for o, s in zip(others, scores)], [np.ones(o.sum(), bool) for o in others]]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(_lists, found, (pa.int64(), pa.float64(), pa.bool_()))],
                                             names=["owner", "nodes", "scores", "fresh"])

    return vectors.join(asking.select(F.col("owner").alias("row")), "row").select("row", "vector").mapInArrow(run, _LIST)


def _nodes(numbered: DataFrame, count: int) -> DataFrame:
    """``row``, ``vector`` and ``ids``: each different vector with its smallest ``count`` keys, NULL last."""
    copies = Window.partitionBy("vector").orderBy(F.asc_nulls_last("id"), "row")
    first = numbered.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= count)
    return first.groupBy("vector").agg(F.min_by("row", "place").alias("row"), F.array_sort(F.collect_list(
        F.struct("place", "id"))).alias("ids")).select("row", "vector", F.col("ids.id").alias("ids"))


def nearest_vectors(table: DataFrame, queries: Column, key: str = "vec_id", embedding: str = "embedding", count: int = 20,
                    width: int = WIDTH) -> DataFrame:
    """The ``count`` nearest other rows found for each row of ``table`` that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), the key and ``score``, the inner
    product in double precision; ties go to the smaller key.  Every row is in the
    graph, so a query starts at its own neighbours there.  A greater ``width``
    finds more of the true neighbours and takes longer; with the number of rows, all are found.

    Vectors that are NULL, empty or zero or hold a NULL, NaN or infinite value
    take no part.  Repeated rows are rows of their own and neighbours of each
    other; rows with a NULL key are never queries.
    """
    stages = Stages(table, "neighbours")
    marked = table.select(table[key], table[embedding], F.coalesce(queries & table[key].isNotNull(), F.lit(False)).alias("asks"))
    numbered = number_vectors(marked, key, embedding, stages, "asks").where("usable")
    if numbered.limit(2).count() < 2:
        return table.sparkSession.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    # One key more than needed, as a query isn't its own neighbour.
    nodes = stages.put(_nodes(numbered, count + 1))
    vectors, total = nodes.select("row", "vector"), nodes.count()
    blocks = -(-total // BLOCK_ROWS)
    lists = _first_lists(vectors, stages)
    while _fresh_share(lists) > SETTLED:
        lists = _expand(lists, stages.put(_linked(lists)), vectors, blocks, DEGREE, stages)
    links = stages.put(_linked(lists))
    asks = stages.put(numbered.where("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"), "vector").join(
        vectors.withColumnRenamed("row", "owner"), "vector"))
    asking = asks.select("owner").distinct()
    # All neighbours of a query are expanded again, as the graph has changed since.
    own = lists.join(asking, "owner").withColumn("fresh", F.transform("fresh", lambda x: F.lit(True)))
    found = stages.put(_merge(own.unionByName(_entry_lists(vectors, asking)), max(width, count)))
    while not found.where(F.exists("fresh", lambda x: x)).isEmpty():
        found = _expand(found, links, vectors, blocks, max(width, count), stages)
    return _ranked(asks, found, nodes, key, count)


def _ranked(asks: DataFrame, found: DataFrame, nodes: DataFrame, key: str, count: int) -> DataFrame:
    """The best keys of each query from the copies of its own vector and those of the nodes found."""
    least = F.coalesce(F.get("scores", F.lit(count - 1)), F.lit(float("-inf")))
    near = F.filter(F.arrays_zip("nodes", "scores"), lambda x: x["scores"] >= least)
    others = asks.join(found, "owner").select("query", "query_id", F.inline(near)).select(
        "query", "query_id", F.col("nodes").alias("row"), F.col("scores").alias("score")).join(nodes.select("row", "ids"), "row")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    itself = F.array_position("ids", F.col("query_id")) - 1
    copies = asks.select("query", "query_id", F.col("owner").alias("row"), square.alias("score")).join(
        nodes.select("row", "ids"), "row").withColumn("ids", F.filter("ids", lambda x, i: i != F.coalesce(itself, F.lit(-1))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return others.unionByName(copies).select("query", "query_id", "score", F.explode("ids").alias("id")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(key), "score")
