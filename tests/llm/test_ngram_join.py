"""Similar documents compared with all pairs of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from basketlens.llm import ngram_join
from tests.llm.rows import documents, odd_documents


def grams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [grams(text or "") for _, text, _ in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) / len(a | b) >= 0.8:
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (key, _, _), g in zip(rows, group):
        smallest[g] = min(smallest.get(g, key), key)
    return [(key, n, smallest[g]) for (key, _, _), n, g in zip(rows, links, group)]


def near_copies():
    """Texts with copies from exact to half changed, and one large group of near copies."""
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for base in range(40):
        text = chance.choices(vocabulary, k=chance.choice([3, 8, 60, 300]))
        for edits in (0, 0, 1, 3, 30) if base else [1] * 120:
            changed = list(text)
            for _ in range(edits):
                changed[chance.randrange(len(changed))] = chance.choice(vocabulary)
            rows.append((len(rows), " ".join(changed) + chance.choice(["", ".", "!\n"]), "a"))
    return rows


@pytest.mark.parametrize("tile", [400, 7])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_CLASSES", tile)
    rows = near_copies()
    got = ngram_join.join_similar(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_links"], r["class_id"]) for r in got] == brute_force(rows)


def test_rows_without_a_key_of_their_own(spark):
    rows = near_copies()
    keys = [None if i % 7 == 0 else i // 3 for i, _, _ in rows]
    found = ngram_join.join_similar(documents(spark, [(key, text, "a") for key, (_, text, _) in zip(keys, rows)])).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in found) == Counter(
        (key, n) for key, (_, n, _) in zip(keys, brute_force(rows)))


def test_keeps_one_of_each_group(spark):
    rows = near_copies()
    docs = documents(spark, rows)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in brute_force(rows)})


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.9)):
        bands, rows = ngram_join.choose_bands(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall and bands * rows <= 100


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = sorted((str(r["doc_id"]), r["n_links"], str(r["class_id"])) for r in ngram_join.join_similar(docs).collect())
    assert got == [("1", 0, "1"), ("2", 0, "2"), ("3", 0, "3"), ("4", 0, "4"), ("4", 1, "4"), ("4", 1, "4"),
                   ("5", 0, "5"), ("None", 0, "None")]
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.schema == docs.schema and kept.count() == docs.count() - 1
    assert ngram_join.join_similar(docs.limit(0)).count() == 0 == ngram_join.keep_one_of_each(docs.limit(0)).count()
