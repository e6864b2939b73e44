"""WARC records: framing, segments and exact round trips."""

from __future__ import annotations

import hashlib

import pandas as pd
import pytest

from basketlens.llm import warc


def test_chunked_framing():
    for size in (0, 1, 5, 16, 17):
        body = bytes(range(size))
        assert warc.unchunk_body(warc.chunk_body(body, 5)) == body
    assert warc.unchunk_body(b"3;name=x\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunk_body(b"2\r\nabc\r\n0\r\n\r\n")


def test_segments_must_be_complete():
    fields = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x>", "WARC-Date": "d"}
    archive = b"".join(r + b"\r\n\r\n" for r in warc.segment_records(fields, b"0123456789", 4))
    parts = pd.DataFrame([{"number": int(f["warc-segment-number"]), "block": block,
                           "total": float(f.get("warc-segment-total-length", "nan"))}
                          for f, block in warc.parse_records(archive)])
    assert warc.join_segments(parts.sample(frac=1, random_state=0))["block"].tolist() == [b"0123456789"]
    for lost in range(3):
        assert warc.join_segments(parts.drop(lost))["block"].tolist() == [None]


def test_pages_come_back(spark, scratch_dir):
    same, long = "<p>" + "same é" * 40 + "</p>", "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20_000
    rows = [(3, same), (1, same), (2, same), (None, same), (4, "short"), (5, "short"), (6, None), (7, ""), (8, long), (9, long),
            (10, long + "!"), (10, long + "!"), (None, None)]
    pages = spark.createDataFrame([(i, "http://a b.net/\r\nx", html, "mine") for i, html in rows],
                                  "page_id bigint, url string, html string, digest string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    records = warc.read_archives(spark, f"{scratch_dir}/archives")
    stored = {(r["page_id"], bytes(r["payload"]).decode()) for r in records.where("payload is not null").collect()}
    assert stored == {(1, same), (4, "short"), (5, "short"), (6, ""), (7, ""), (8, long), (10, long + "!"), (None, "")}
    got = sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                  for r in warc.resolve_revisits(records).collect()), key=str)
    first = {same: 1, long: 8}
    assert got == sorted(((i, len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest(),
                           *(("revisit", first[html]) if html in first and first[html] != i else ("response", None)))
                          for i, html in rows), key=str)


def test_payloads_are_not_shuffled_for_few_repeats(spark, capsys):
    rows = [(i, "http://a.net/", f"{i // 2}" * 200) for i in range(20, 29)] + [(None, None, "11" * 200), (5, None, None), (5, None, None)]
    marked = warc.mark_revisits(spark.createDataFrame(rows, "page_id bigint, url string, html string"), "page_id", "url", "html", 100)
    marked.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    stored = sorted((r["page"] or 0, r["stored"]) for r in marked.collect())
    assert stored == [(0, False), (5, True), (5, True), *((i, i % 2 == 0) for i in range(20, 29))]


def test_archives_are_unpacked_once(spark, scratch_dir, capsys):
    pages = spark.createDataFrame([(1, "http://a.net/", "x" * 200), (2, "http://a.net/", "x" * 200)],
                                  "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    resolved = warc.resolve_revisits(warc.read_archives(spark, f"{scratch_dir}/archives"))
    resolved.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "MapInArrow" not in plan and "binaryFile" not in plan
    assert sorted((r["page_id"], r["refers_to"]) for r in resolved.where("record_type = 'revisit'").collect()) == [(2, 1)]


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    assert warc.resolve_revisits(warc.read_archives(spark, f"{scratch_dir}/archives")).count() == 0
