"""Poisson copies: distribution, target shares, order and odd rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from basketlens.llm.mixing import mix_sources, poisson_steps
from tests.llm.rows import documents, odd_documents


def test_steps_are_the_distribution(spark):
    for mean in (0.01, 1.0, 7.5, 900.0):
        steps = spark.range(1).select(poisson_steps(F.lit(mean)).alias("s")).first()["s"]
        total, log = 0.0, -mean
        for k, got in enumerate(steps):
            total += math.exp(log)
            log += math.log(mean) - math.log(k + 1)
            assert math.isclose(got, total, rel_tol=1e-9, abs_tol=1e-300)
        assert abs(steps[-1] - 1) < 1e-9


def test_shares_and_copies(spark):
    rows = [(i, f"text {i:05}", "big" if i % 10 else "small") for i in range(20_000)]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, weights={"big": 1, "small": 1}).collect()
    by_source = Counter(r["source"] for r in mixed)
    assert abs(by_source["small"] / len(mixed) - 0.5) < 0.02 and abs(len(mixed) - 20_000) < 600
    copies = Counter(r["doc_id"] for r in mixed if r["source"] == "small")
    drawn = Counter(copies.get(i, 0) for i in range(0, 20_000, 10))
    for k in range(10):
        assert abs(drawn[k] / 2000 - math.exp(-5) * 5 ** k / math.factorial(k)) < 0.04
    again = mix_sources(docs.repartition(7), weights={"big": 1, "small": 1}).collect()
    assert Counter(again) == Counter(mixed)
    assert [r["doc_id"] for r in mixed] != sorted(r["doc_id"] for r in mixed)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = mix_sources(docs, temperature=1.0)
    assert got.schema == docs.schema
    known = {(r["doc_id"], r["text"]) for r in docs.collect()}
    assert {(r["doc_id"], r["text"]) for r in got.collect()} <= known
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs, weights={}).count() == 0
