"""Key lookups of small inputs against large tables, checked by brute force."""

from __future__ import annotations

import random

import pytest

from basketlens.functions.joins import rows_not_in


def _expected(small, history, width):
    seen = {r[:width] for r in history}
    return sorted((r for r in small if any(k is None for k in r[:width]) or r[:width] not in seen),
                  key=repr)


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_rows_not_in_matches_brute_force(spark, threshold):
    rng = random.Random(7)
    ids = [None, *range(40)]
    # Repeated rows, NULL keys and keys on both sides; without a threshold nothing is broadcast.
    small = [(rng.choice(ids), rng.choice([None, 1, 2]), i % 3) for i in range(120)]
    small += small[:10]
    history = [(rng.choice(ids), rng.choice([None, 1, 2])) for _ in range(300)]
    s = spark.createDataFrame(small, "a bigint, b int, v int")
    h = spark.createDataFrame(history, "a bigint, b int")

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    got = sorted(map(tuple, rows_not_in(s, h, ["a", "b"]).collect()), key=repr)
    assert got == _expected(small, history, 2)

    one = sorted(map(tuple, rows_not_in(s, h.select("a"), ["a"]).collect()), key=repr)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert one == _expected(small, [(a,) for a, _ in history], 1)


def test_rows_not_in_empty_history(spark):
    s = spark.createDataFrame([(1,), (None,), (1,)], "a bigint")
    h = spark.createDataFrame([], "a bigint")
    assert sorted(map(tuple, rows_not_in(s, h, ["a"]).collect()), key=repr) == sorted(
        [(1,), (None,), (1,)], key=repr)
