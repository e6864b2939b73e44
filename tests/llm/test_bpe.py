"""Encoding compared with tiktoken on whole texts, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from basketlens.llm import bpe
from tests.llm.rows import documents, odd_documents


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as file:
        return bpe.build_encoding(file.read())


@pytest.mark.parametrize("text", [
    "It's  fine,\n\n  isn't it?   ", "é" * 30_000, "a b\u3000\u3000c " * 5000, " " * 15_000 + "x" + "\n" * 12_000,
    "x" + " \t" * 9000 + "12 34" * 9000, "\u200b \u200b" * 8000])
@pytest.mark.parametrize("chunk", [50, 10_001])
def test_chunks_give_the_tokens_of_the_whole_text(encoding, text, chunk):
    assert bpe.encode(encoding, text, chunk) == encoding.encode_ordinary(text)
    assert "".join(part for part, _ in bpe.split_text(text, chunk)) == text


def test_the_split_pattern_cuts_like_its_plain_form(encoding):
    plain = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    slow = tiktoken.Encoding("plain", pat_str=plain, mergeable_ranks=encoding._mergeable_ranks, special_tokens={})
    chance = random.Random(5)
    parts = ["'", "s", "ll", "'re", "'S", "é", "x1", "٣", ".", "?!", "🙂", " ", "  ", "\n", "\r\n", "\t", "\u3000", "\u200b"]
    for _ in range(5000):
        text = "".join(chance.choices(parts, k=chance.randrange(12)))
        assert regex.findall(bpe.SPLIT_PATTERN, text) == regex.findall(plain, text)
        assert encoding.encode_ordinary(text) == slow.encode_ordinary(text)


def test_a_million_spaces_round_trip(encoding):
    text = "a" + " " * 1_000_000 + "b"
    assert encoding.decode_bytes(bpe.encode(encoding, text)) == text.encode()


def test_columns_and_round_trip(spark, encoding):
    rows = documents(spark, [(1, "Hello wörld, it's 2024!", "a"), (2, "", "a"), (3, None, "a")])
    got = {r["doc_id"]: r for r in bpe.encode_texts(rows).collect()}
    for key, text in ((1, "Hello wörld, it's 2024!"), (2, ""), (3, "")):
        ids = encoding.encode_ordinary(text)
        assert got[key]["token_ids"] == ids and got[key]["n_tokens"] == len(ids)
        assert got[key]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[key]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = bpe.encode_texts(docs)
    assert got.count() == docs.count()
    assert got.columns.count("token_ids") == 1 and dict(got.dtypes)["token_ids"] == "array<int>"
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_odd_texts_decode_to_themselves(spark, encoding):
    got = bpe.encode_texts(odd_documents(spark)).collect()
    for row in got:
        text = row["text"] or ""
        assert row["token_ids"] == bpe.encode(encoding, text) and row["n_tokens"] == len(row["token_ids"])
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert sum(row["doc_id"] == 4 for row in got) == 3
