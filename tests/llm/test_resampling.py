"""Importance resampling compared with a plain count over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from basketlens.llm.resampling import hash_features, resample
from tests.llm.rows import documents, odd_documents


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, percent, least):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features(text, longest)[1])

    own, wanted = count(t for _, t, _ in rows), count(target)
    size, goal = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    found = []
    for key, text, _ in rows:
        n_words, runs = features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((own[b] + 1) * goal)))
                 for b in (zlib.crc32(f.encode()) % buckets for f in runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((key, len(runs), weight, weight + noise, n_words))
    able = sorted((f for f in found if f[4] >= least), key=lambda f: (-f[3], f[0]))
    ranks = {f[0]: i for i, f in enumerate(able[:len(able) * percent // 100], 1)}
    return {(*f[:4], ranks.get(f[0])) for f in found}


def test_against_plain_counts(spark):
    chance = random.Random(9)
    words = ["Größe", "the", "X1", "日本語", "of", "naïve", "WORD", "İ", "a", "b7"]
    rows = [(i, "".join(chance.choice(words) + chance.choice([" ", ", ", "\n", "_", "-"])
                        for _ in range(chance.randrange(60))), "a") for i in range(300)]
    rows += [(300, None, "a"), (301, "", "a"), (302, " .! ", "a")]
    target = ["the of the word", "a the b7 Größe", None]
    docs, texts = documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 50)):
        got = [tuple(r) for r in resample(docs, texts, max_words=longest, buckets=buckets).collect()]
        assert len(got) == len(rows)
        assert set(got) == expected(rows, target, longest, buckets, 10, 20)


def test_ties_go_to_the_smaller_key(spark):
    docs = documents(spark, [(7, "word " * 30, "a")] * 10 + [(8, "word " * 30, "a")] * 10)
    got = resample(docs, docs, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 11)) and len({r["doc_id"] for r in got if r["rank"]}) == 1


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = resample(docs, docs, percent=100).collect()
    assert len(got) == docs.count() and sum(r["rank"] is not None for r in got) == 1
    assert resample(docs.limit(0), docs.limit(0)).count() == 0
    assert hash_features(docs).columns == [c for c in docs.columns if c != "text"] + ["n_words", "features"]
