"""Odd rows that every operator on texts must take, all made up for the tests."""

from __future__ import annotations

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """A documents table from (doc_id, text, source) rows."""
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCS)


def odd_documents(spark):
    """NULLs, an empty and a very long text, repeated rows and keys, and clashing extra columns."""
    long_text = "some words that go on and on without end " * 5000
    rows = [(1, None, "a"), (2, "", "a"), (None, "a text that has no key at all", None), (3, long_text, "b"),
            (4, "the same row comes two times here", "b"), (4, "the same row comes two times here", "b"),
            (4, "another text under the same key as before", None), (5, " \n\n \t ", "")]
    docs = documents(spark, rows)
    for name in ("id", "row", "class", "score", "hash", "position", "token_ids", "rule", "line", "licenses", "key"):
        docs = docs.selectExpr("*", f"'mine' as `{name}`")
    return docs
