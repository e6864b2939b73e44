"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge to another.

    ``edges`` has two long columns ``a`` and ``b``; ``component`` is the
    smallest node reachable.  Edges with a NULL end and loops are ignored, so
    an empty table gives an empty result.

    Each pass links the neighbours of a node to the smallest of them: first the
    larger neighbours, then the smaller ones.  The number of edges never
    grows, and the number of passes grows with the logarithm of the longest
    path.  A node with very many edges is reduced by a partial ``min`` before
    the shuffle, and the join that follows can be split by adaptive execution.
    """
    links = stages.put(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stages.put(large.distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stages.put(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.coalesce(F.bit_xor(mixed), F.lit(0)),
                           F.coalesce(F.sum(F.shiftright(mixed, 24)), F.lit(0))).first())
