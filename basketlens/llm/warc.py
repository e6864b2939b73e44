"""Write pages as WARC records and read archives back, joining segmented records.

A payload is stored as an HTTP response with chunked transfer framing.  A record
longer than the segment size continues in further records, which name the first
one's identifier and their own number.  A payload that an earlier page already
has is stored as a revisit record without a body.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages

CRLF = b"\r\n"
HTTP_HEAD = CRLF.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Transfer-Encoding: chunked",
                       b"", b""])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 16 * 1024
SEGMENT_BYTES = 64 * 1024
RECORDS_PER_FILE = 500


def chunk_body(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame a body for HTTP's chunked transfer."""
    chunks = (body[i:i + size] for i in range(0, len(body), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"


def unchunk_body(framed: bytes) -> bytes:
    """The body inside a chunked transfer; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.index(CRLF, at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if framed[at:at + 2] != CRLF:
            raise ValueError("a chunk doesn't end where its size says")
        parts.append(framed[end + 2:at])
        at += 2


def http_payload(block: bytes) -> bytes:
    """The body of a stored HTTP response, without its transfer framing."""
    head, _, body = block.partition(CRLF + CRLF)
    return unchunk_body(body) if b"transfer-encoding: chunked" in head.lower() else body


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record without the two line ends that follow it."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + CRLF + CRLF + block


def segment_records(fields: dict[str, object], block: bytes, size: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """One record, or a first segment and its continuations if the block is longer than ``size``."""
    if len(block) <= size:
        yield format_record(fields, block)
        return
    for number, start in enumerate(range(0, len(block), size), 1):
        own = fields if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"]}
        last = {"WARC-Segment-Total-Length": len(block)} if start + size >= len(block) else {}
        yield format_record(own | {"WARC-Segment-Number": number} | last, block[start:start + size])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(CRLF + CRLF, at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4:at]
        at += 4


def mark_revisits(pages: DataFrame, key: str, url: str, html: str, min_revisit_bytes: int) -> DataFrame:
    """The pages with their payloads' digests, and whether each is ``stored`` in full or revisits another page."""
    payload = F.coalesce(pages[html].cast("binary"), F.lit(b""))
    rows = pages.select(pages[key].cast("bigint").alias("page"), F.coalesce(pages[url], F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    # Written first, so that Spark knows its size: a small one is broadcast, and the payloads aren't shuffled.
    shared = Stages(pages, "warc").put(shared.select("digest", "first"))
    return rows.join(shared, "digest", "left").select(
        "page", "url", "digest", F.col("page").eqNullSafe(F.coalesce("first", "page")).alias("stored"), "payload")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 100) -> None:
    """Write a record for every row of ``pages`` to WARC files in ``folder``.

    Of the rows whose payloads are equal and at least ``min_revisit_bytes``
    long, those with the smallest key (NULL last) are stored in full and the
    others revisit them; shorter payloads are always stored.  A NULL payload is
    empty.  Repeated rows get a record each.
    """
    marked = mark_revisits(pages, key, url, html, min_revisit_bytes)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                out: list[bytes] = []
                for row in batch.slice(start, 200).to_pylist():
                    fields = {"WARC-Type": "response" if row["stored"] else "revisit",
                              "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
                              "WARC-Target-URI": "".join(row["url"].split()),
                              "WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http;msgtype=response",
                              "X-Page-ID": "" if row["page"] is None else row["page"]}
                    if row["stored"]:
                        out += segment_records(fields, HTTP_HEAD + chunk_body(row["payload"]))
                    else:
                        out.append(format_record(fields | {"WARC-Profile": REVISIT_PROFILE}, b""))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    # Two line ends close each record, as the text writer's separator does.
    (marked.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(folder))


_RECORD = ("record_id string, page bigint, url string, record_type string, digest string, number int, total bigint, "
           "block binary")


def _read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The records of all archives in a folder: those in segments, or the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for fields, block in parse_records(pa.input_stream(archive.as_buffer(), compression="gzip").read()):
                    if ("warc-segment-number" in fields) == segmented:
                        page = fields.get("x-page-id")
                        rows.append((
                            fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(page) if page else None,
                            fields.get("warc-target-uri"), fields["warc-type"],
                            fields.get("warc-payload-digest", "").removeprefix("sha256:"),
                            int(fields.get("warc-segment-number", 1)),
                            int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                            block))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in _RECORD.split(", "))])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, _RECORD)


def join_segments(parts: pd.DataFrame) -> pd.DataFrame:
    """One record from its segments; the block is None unless they are complete and as long as stated."""
    parts = parts.sort_values("number")
    block, total = b"".join(parts["block"]), parts["total"].iloc[-1]
    complete = list(parts["number"]) == list(range(1, len(parts) + 1)) and total == len(block)
    record = parts.iloc[:1].copy()
    record["block"], record["total"] = [block if complete else None], [len(block)]
    return record


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages of all archives in ``folder``, one row per stored page.

    Columns: ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``payload_digest`` as the record states it, and ``payload``, which is NULL
    for revisits and for records of which a segment is missing.  Only records in
    segments are shuffled, by the identifier of their first one.
    """
    parts = _read_records(spark, folder, True).groupBy("record_id").applyInPandas(join_segments, _RECORD)
    records = _read_records(spark, folder, False).unionByName(parts)

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series) -> pd.Series:
        return blocks.map(lambda block: None if block is None else http_payload(block))

    return records.select(
        F.col("page").alias("page_id"), "url", "record_type", F.col("digest").alias("payload_digest"),
        payload(F.when(F.col("record_type") != "revisit", F.col("block"))).alias("payload"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add to each record the size and digest of its full payload and, for revisits, the page that has it.

    Sizes and digests are written once, as each further use would unpack the archives again.
    """
    found = Stages(records, "warc").put(records.select(
        "page_id", "url", "record_type", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest")))
    stored = found.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), F.first("payload_bytes", ignorenulls=True).alias("stored_bytes"))
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes").join(stored, "payload_digest", "left")
    return found.where("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        revisits.withColumnRenamed("stored_bytes", "payload_bytes"))
