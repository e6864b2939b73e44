"""Spelling variants compared with all pairs of words, over made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from basketlens.llm.spelling import corpus_words, group_spellings, near_words
from tests.llm.rows import documents, odd_documents


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def grouped(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


def test_against_all_pairs(spark):
    chance = random.Random(5)
    stems = ["".join(chance.choices("abé", k=chance.randint(4, 9))) for _ in range(60)]
    rows = [(i, " ".join(w.capitalize() for w in chance.choices(stems, weights=range(1, 61), k=200)) + " naïve5x×y", "a")
            for i in range(40)]
    counts = Counter()
    for key, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{key}:{word}".encode())
            counts[word[:mark % len(word)] + word[mark % len(word) + 1:] if mark % 7 == 0 else word] += 1
    words = corpus_words(documents(spark, rows), typo_every=7)
    assert {r["word"]: r["n"] for r in words.collect()} == counts
    got = [tuple(r) for r in group_spellings(words).collect()]
    assert len(got) == len(set(got)) and set(got) == grouped(counts)
    assert sum(form is not None for _, form, *_ in got) > 20


def test_chains_end_at_their_root(spark):
    counts = {"color": 40, "colour": 100, "colr": 9, "colou": 15, "colors": 3, "apple": 3, "ap\nple": 4, "éclair": 8, "eclair": 4}
    words = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n bigint")
    got = {tuple(r) for r in group_spellings(words).collect()}
    assert got == grouped(counts)
    assert ("colors", "color", "colour", 3, 1, 40) in got


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert {r["word"]: r["n"] for r in group_spellings(corpus_words(docs)).collect()}["words"] == 5000
    assert group_spellings(corpus_words(docs.limit(0))).count() == 0


def test_word_tables_are_not_broadcast(spark, scratch_dir, capsys):
    class Unwritten:
        def put(self, df):
            return df

    spark.createDataFrame([("color", 40), ("colour", 100)], "word string, n bigint").write.parquet(f"{scratch_dir}/words")
    words = spark.read.parquet(f"{scratch_dir}/words")
    near_words(words.select("word"), Unwritten()).explain()
    group_spellings(words).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
