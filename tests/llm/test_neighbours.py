"""Nearest neighbours: recall against brute force, exact scores and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm.neighbours import nearest_vectors


def test_recall_and_scores(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(3000, 24)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors(rows, F.col("vec_id") % 20 == 0, width=200).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r)
    exact, hits = vectors.astype(np.float64), 0
    assert sorted(found) == list(range(0, 3000, 20))
    for query, rows_found in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        assert [r["rank"] for r in rows_found] == list(range(1, 21))
        np.testing.assert_allclose([r["score"] for r in rows_found], [scores[r["vec_id"]] for r in rows_found], rtol=1e-12)
        assert [r["score"] for r in rows_found] == sorted((r["score"] for r in rows_found), reverse=True)
        hits += len({r["vec_id"] for r in rows_found} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("copies, apart", [(18, 0.0), (500, 0.0), (18, 1e-4)])
def test_groups_of_copies(spark, copies, apart):
    """Queries in a tight group find 20 neighbours: first its smallest keys, then others."""
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16))
    vectors[200:200 + copies] = 3 * vectors[200] + apart * random.normal(size=(copies, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(rows, F.col("vec_id").between(200, 203)).orderBy("query_id", "rank").collect()
    for query in range(200, 204):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        expected = [int(i) for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert [r["vec_id"] for r in got if r["query_id"] == query] == expected


def test_odd_rows(spark):
    rows = [(20, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (None, [3.0, 1.0]), (0, None), (40, [0.0, 0.0]),
            (60, [float("nan"), 1.0]), (5, [-1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(20, 1, None, 3.0), (20, 2, 2, 2.0), (20, 3, 2, 2.0), (20, 4, 3, 2.0), (20, 5, 5, -1.0)]
    assert nearest_vectors(table.limit(1), F.lit(True)).count() == 0
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
