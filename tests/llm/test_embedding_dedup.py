"""Linked embeddings compared with all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.llm import embedding_dedup


def all_pairs(ids, vectors, threshold=0.9):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    group = list(ids)
    changed = True
    while changed:
        new = [min([group[i], *(group[j] for j in np.nonzero(linked[i])[0])]) for i in range(len(ids))]
        changed, group = new != group, new
    return {key: (int(linked[i].sum()), group[i], group[i] == key) for i, key in enumerate(ids)}


@pytest.mark.parametrize("tile", [5000, 60])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile)
    random = np.random.default_rng(0)
    centres = random.normal(size=(40, 48)) * np.linspace(3, 0.2, 48)
    vectors = np.concatenate([centres[random.integers(0, 40, 300)] + random.normal(size=(300, 48)) * 0.25,
                              centres[:1] + random.normal(size=(80, 48)) * 0.1]) * random.uniform(0.1, 9, (380, 1))
    ids = [int(i) for i in random.permutation(380)]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, vectors)], "vec_id bigint, embedding array<double>, row int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.link_embeddings(rows).collect()}
    assert got == all_pairs(ids, vectors)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (9, [1.0, 1.0]), (8, [2.0, 2.0]),
            (8, [2.0, 2.0]), (None, [1.0, 1.0]), (7, [1.0]), (10, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"]), r["kept"])
                 for r in embedding_dedup.link_embeddings(table).collect())
    alone = [(str(i), 0, str(i), True) for i in range(1, 7)]
    assert got == sorted([*alone, ("7", 1, "7", True), ("10", 1, "7", False), ("8", 3, "8", True), ("8", 3, "8", True),
                          ("9", 3, "8", False), ("None", 3, "8", False)])
    assert embedding_dedup.link_embeddings(table.limit(0)).count() == 0


def test_one_usable_vector(spark):
    table = spark.createDataFrame([(7, [1.0, 2.0]), (8, None)], "vec_id bigint, embedding array<double>")
    assert sorted(tuple(r) for r in embedding_dedup.link_embeddings(table).collect()) == [(7, 0, 7, True), (8, 0, 8, True)]
