"""Connected components of paths, stars and cycles."""

from __future__ import annotations

from basketlens.llm.components import connected_components
from basketlens.llm.staging import Stages


def test_components(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, i) for i in range(1001, 1100)] + [(999, 1050)]
    cycle = [(7, 5), (5, 6), (6, 7), (6, 7), (8, 8), (None, 3)]
    edges = spark.createDataFrame(path + star + cycle, "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges, Stages(edges, "test")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 999 for i in range(999, 1100)}, 5: 5, 6: 5, 7: 5}


def test_no_edges(spark):
    edges = spark.createDataFrame([], "a bigint, b bigint")
    assert connected_components(edges, Stages(edges, "test")).count() == 0
