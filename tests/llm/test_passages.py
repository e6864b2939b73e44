"""Removed passages compared with a plain search for equal strings, over made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from basketlens.llm.passages import join_ranges, remove_repeated_passages
from tests.llm.rows import documents, odd_documents


def expected(rows, length):
    first = {}
    texts = [(key, (text or "").encode()) for key, text, _ in rows]
    for key, text in texts:
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            first[string] = min(key, first.get(string, key))
    found = []
    for key, text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < key:
                gone.update(range(i, i + length))
        spans = [[i, next(j for j in range(i, len(text) + 1) if j not in gone)] for i in sorted(gone) if i - 1 not in gone]
        found.append((key, len(text), spans, bytes(b for i, b in enumerate(text) if i not in gone)))
    return sorted(found)


def removed(docs, **options):
    return sorted((r[0], r["n_bytes"], [list(s) for s in r["spans"]], bytes(r["kept"])) for r in
                  remove_repeated_passages(docs, **options).collect())


@pytest.mark.parametrize("bin_bytes", [1 << 20, 1500])
def test_against_plain_search(spark, bin_bytes):
    chance = random.Random(4)
    parts = ["".join(chance.choices("abcdé ", k=chance.randint(10, 90))) for _ in range(60)]
    rows = [(chance.randrange(10_000), "".join(chance.choices(parts, weights=range(1, 61), k=chance.randrange(9))), "a")
            for _ in range(150)]
    rows += [(5, "=" * 400, "a"), (6, "x" + "=" * 300, "a"), (7, "=" * 49, "a"), (8, "ab" * 200, "a"), (9, "ba" * 100, "a"),
             (10, "ab" * 25, "a"), (11, None, "a"), (12, "", "a"), (3, "=" * 50 + "\n" + "=" * 51, "a"), (3, "=" * 60, "a")]
    rows += [(chance.randrange(10_000), text, "a") for _, text, _ in rows[:40]]
    docs = documents(spark, rows).repartition(3)
    assert removed(docs, bin_bytes=bin_bytes) == expected(rows, 50)


def test_other_lengths(spark):
    rows = [(1, "a made-up sentence of some length", "a"), (2, "again a made-up sentence of some kind", "a")]
    assert removed(documents(spark, rows), length=24) == expected(rows, 24)
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, rows), length=7)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = remove_repeated_passages(docs).collect()
    assert len(got) == docs.count() and all(not r["spans"] for r in got)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_ranges_of_a_block_are_one_row():
    ranges = pa.table({"block": pa.array([7, 2, 7, 7, 2, 7], pa.int64()), "start": pa.array([60, 5, 0, 10, 90, 20], pa.int32()),
                       "stop": pa.array([110, 55, 80, 60, 140, 70], pa.int32())})
    assert join_ranges(ranges).to_pylist() == [{"block": 2, "start": [5, 90], "stop": [55, 140]}, {"block": 7, "start": [0], "stop": [110]}]
    assert join_ranges(ranges[:0]).num_rows == 0
