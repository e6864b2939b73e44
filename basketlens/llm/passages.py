"""Remove the passages that a document shares with earlier ones, byte for byte.

Whole copies are found by their digest.  Strings of ``length`` bytes that are equal have
the same anchor: the smallest hash of the short strings in them.  So the places whose
anchor occurs in one document only are left out, and the others are dealt by their
anchors to bins of bounded size.  Within a bin, merged Burrows-Wheeler transforms bring
equal strings together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages, small_side
from basketlens.llm.suffixes import repeated_intervals, sort_places

# Bytes of text that one task holds at a time, in a block of documents and in a bin.
BLOCK_BYTES, BIN_BYTES = 4 << 20, 1 << 19
PIECE = 1 << 15
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
_STRINGS = "bin bigint, block bigint, id bigint, start int, stop int, string binary"
_NULL_KEY = -(1 << 63)


def mark_copies(docs: DataFrame, key: str, text: str, stages: Stages) -> DataFrame:
    """``id``, ``text`` as bytes and ``copy``: a document with a smaller key has the same whole text."""
    rows = docs.select(F.coalesce(docs[key].cast("bigint"), F.lit(_NULL_KEY)).alias("id"), docs[text].cast("binary").alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return rows.join(small_side(stages.put(first.select("digest", "first"))), "digest", "left").select(
        "id", "text", F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("copy"))


def pack_blocks(rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents by the block: ``block``, ``bytes`` (of text) and ``rows``, compressed.  One long text is a block of its own."""
    schema = pa.schema([("id", pa.int64()), ("text", pa.binary()), ("copy", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null(b"")
            batch = pa.record_batch([batch.column("id"), texts, batch.column("copy")], schema=schema)
            ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(), dtype=np.int64)
            start = 0
            while start < len(batch):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch[start:stop])
                yield pa.record_batch([pa.array([int(ends[stop - 1] - before)]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                      names=["bytes", "rows"])
                start = stop

    return rows.mapInArrow(run, "bytes bigint, rows binary").withColumn("block", F.monotonically_increasing_id())


class Block:
    """The documents of a block as one run of bytes."""

    def __init__(self, rows: bytes):
        table = pa.ipc.open_stream(rows).read_all()
        texts = table.column("text").chunk(0)
        self.ids, self.copy = table.column("id").to_numpy(), table.column("copy").to_numpy()
        self.sizes = pa.compute.binary_length(texts).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.text = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)

    def runs(self, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of places with one anchor, whose strings end in the same document: anchor, first place, end, document.

        Copies have none, as their first document stands for them.
        """
        anchors = string_anchors(self.text, length, anchor)
        whole = np.zeros(len(self.text) + 1, np.int8)
        long = (self.sizes >= length) & ~self.copy
        np.add.at(whole, (self.ends - self.sizes)[long], 1)
        np.add.at(whole, (self.ends - length + 1)[long], -1)
        whole = np.cumsum(whole, dtype=np.int8)[:len(anchors)].astype(bool)
        changes = np.ones(len(anchors) + 1, bool)
        changes[1:-1] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
        edges = np.flatnonzero(changes)
        starts, stops = edges[:-1], edges[1:]
        starts, stops = starts[whole[starts]], stops[whole[starts]]
        return anchors[starts].astype(np.int64), starts, stops, np.searchsorted(self.ends, starts, "right")


def anchor_size(text_bytes: int, length: int) -> int:
    """Bytes of an anchor that are seldom the same by chance in so much text, which holds about two bits a byte."""
    return min(6 + math.ceil(math.log2(text_bytes + 1) / 2), length - 8)


def string_anchors(text: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """The anchor of the ``length`` bytes from each place on: the smallest hash of ``anchor`` bytes in them."""
    found = [np.zeros(0, np.uint64)]
    for start in range(0, len(text) - length + 1, PIECE):
        hashes = text[start:start + PIECE + length - 1].astype(np.uint64) + np.uint64(1)
        width, factor = 1, _MIX[0]
        while width < anchor:
            step = min(width, anchor - width)
            hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
            width, factor = width + step, factor * factor % (1 << 64)
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(_MIX[1])
        hashes ^= hashes >> np.uint64(29)
        places, width = length - anchor + 1, 1
        while 2 * width <= places:
            hashes = np.minimum(hashes[:-width], hashes[width:])
            width *= 2
        found.append(np.minimum(hashes[:len(hashes) - (places - width)], hashes[places - width:]))
    return np.concatenate(found)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every place of the given ranges."""
    first = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - first, sizes)


def _strings(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(text[spread(starts, sizes)])])


def block_anchors(blocks: DataFrame, length: int, anchor: int) -> DataFrame:
    """``anchor``, ``places`` (how many have it), ``block`` and ``several`` (documents of the block have it).

    Values that change from row to row stand together, so that the rest compresses well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                block = Block(rows.as_py())
                anchors, starts, stops, documents = block.runs(length, anchor)
                order = np.argsort(anchors, kind="stable")
                anchors, ids = anchors[order], block.ids[documents[order]]
                first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else order
                several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first) if len(first) else first > 0
                places = np.add.reduceat((stops - starts)[order], first) if len(first) else first
                yield pa.record_batch([pa.array(anchors[first]), pa.array(places.astype(np.int32)),
                                       pa.array(np.full(len(first), number)), pa.array(several)],
                                      names=["anchor", "places", "block", "several"])

    return blocks.mapInArrow(run, "anchor bigint, places int, block bigint, several boolean")


def cut_strings(blocks: DataFrame, shared: DataFrame, length: int, anchor: int, bins: int) -> DataFrame:
    """The stretches of each block that have a shared anchor, by bin.

    Of equal stretches in a block, those of later documents are repeats whatever other
    blocks hold; they come with their end instead of their bytes.  Places with a ``common`` anchor
    are dealt by their whole string instead, so that no bin gets them all.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        wanted = right.column("anchor").to_numpy()
        order = np.argsort(wanted)
        if not len(wanted):
            return results[0]
        for number, rows in zip(left.column("block").to_pylist(), left.column("rows")):
            block = Block(rows.as_py())
            anchors, starts, stops, documents = block.runs(length, anchor)
            at = np.minimum(np.searchsorted(wanted, anchors, sorter=order), len(wanted) - 1)
            found = wanted[order[at]] == anchors
            common = right.column("common").to_numpy()[order[at]] & found
            alone = spread(starts[common], (stops - starts)[common])
            keys = np.concatenate([anchors[found & ~common], _string_hashes(block.text, alone, length)])
            documents = np.concatenate([documents[found & ~common], np.repeat(documents[common], (stops - starts)[common])])
            starts, stops = (np.concatenate([ends[found & ~common], alone + more]) for ends, more in ((starts, 0), (stops, 1)))
            strings, ids = _strings(block.text, starts, stops - starts + length - 1), block.ids[documents]
            texts = strings.dictionary_encode().indices.to_numpy()
            lowest = np.full(texts.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(lowest, texts, ids)
            repeats = ids > lowest[texts]
            results.append(pa.table([
                pa.array(np.where(repeats, starts, keys) % bins), pa.array(np.full(len(ids), number)), pa.array(ids),
                pa.array(starts.astype(np.int32)), pa.array((stops + length - 1).astype(np.int32), mask=~repeats),
                pa.compute.if_else(pa.array(repeats), pa.scalar(None, pa.binary()), strings)], schema=schema))
        return pa.concat_tables(results)

    schema = pa.schema([("bin", pa.int64()), ("block", pa.int64()), ("id", pa.int64()), ("start", pa.int32()),
                        ("stop", pa.int32()), ("string", pa.binary())])
    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(run, _STRINGS)


def _string_hashes(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(places), np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(_MIX[0]) + text[places + i] + np.uint64(1)
    return (hashes ^ hashes >> np.uint64(32)).astype(np.int64)


def join_ranges(ranges: pa.Table) -> pa.Table:
    """One row per block: the lists of ``start`` and ``stop`` of its ranges in order, with those that touch made one."""
    numbers, block = np.unique(ranges.column("block").to_numpy(), return_inverse=True)
    starts, stops = (ranges.column(x).to_numpy() + (block << 32) for x in ("start", "stop"))
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > stops[:-1]])[:len(starts)])
    starts, stops = starts[first], stops[np.append(first[1:], len(stops))[:len(first)] - 1]
    offsets = pa.array(np.searchsorted(starts >> 32, np.arange(len(numbers) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array((x & 0xFFFFFFFF).astype(np.int32))) for x in (starts, stops)]
    return pa.table([pa.array(numbers), *lists], names=["block", "start", "stop"])


def repeated_ranges(strings: DataFrame, length: int) -> DataFrame:
    """``block``, and lists of ``start`` and ``stop`` of the bytes whose strings an earlier document has."""

    def run(table: pa.Table) -> pa.Table:
        return join_ranges(find(table))

    def find(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_null(table.column("string"))).select(["block", "start", "stop"])
        table = table.filter(pa.compute.is_valid(table.column("string")))
        if not len(table):
            return known
        # Equal stretches of several blocks are one text here, with its first document.
        coded = table.column("string").combine_chunks().dictionary_encode()
        texts, ids = coded.indices.to_numpy(), table.column("id").to_numpy()
        sizes = pa.compute.binary_length(coded.dictionary).to_numpy().astype(np.int64)
        lowest = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(lowest, texts, ids)
        joined = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.uint8)
        places = sort_places(joined, sizes, length)
        offsets = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        places = places[places <= (offsets + sizes - length)[owner[places]]]
        interval = repeated_intervals(joined, places, length)
        first = np.minimum.reduceat(lowest[owner[places]], np.flatnonzero(np.diff(interval, prepend=-1)))
        earliest = np.empty(len(joined), np.int64)
        earliest[places] = first[interval]

        counts = sizes[texts] - length + 1
        repeated = earliest[spread(offsets[texts], counts)] < np.repeat(ids, counts)
        row_starts = np.cumsum(counts) - counts
        before = np.concatenate([[False], repeated[:-1]])
        before[row_starts] = False
        after = np.concatenate([repeated[1:], [False]])
        after[row_starts[1:] - 1] = False
        begins, ends = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
        row = np.searchsorted(row_starts, begins, "right") - 1
        shift = table.column("start").to_numpy()[row] - row_starts[row]
        found = pa.table([pa.array(table.column("block").to_numpy()[row]), pa.array((begins + shift).astype(np.int32)),
                          pa.array((ends + shift + length).astype(np.int32))], names=["block", "start", "stop"])
        return pa.concat_tables([known, found.cast(known.schema)])

    return strings.groupBy("bin").applyInArrow(run, "block bigint, start array<int>, stop array<int>")


def _left_over(blocks: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The documents of each block without the bytes in the ranges."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        results = []
        for rows in left.column("rows"):
            block = Block(rows.as_py())
            starts, stops = (pa.compute.list_flatten(right.column(x)).to_numpy() for x in ("start", "stop"))
            depth = np.bincount(starts, minlength=len(block.text) + 1) - np.bincount(stops, minlength=len(block.text) + 1)
            begins = block.ends - block.sizes
            gone = (np.cumsum(depth)[:-1] > 0) | np.repeat(block.copy & (block.sizes >= length), block.sizes)
            edge = np.zeros(len(gone) + 1, bool)
            edge[begins], edge[-1] = True, True
            starts = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
            stops = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
            document = np.searchsorted(block.ends, starts, "right")
            spans = pa.StructArray.from_arrays([pa.array((ends - begins[document]).astype(np.int32)) for ends in (starts, stops)], names=["start", "stop"])
            counts = np.bincount(document, minlength=len(block.ids))
            kept = np.concatenate([[0], np.cumsum(~gone)])[np.concatenate([[0], block.ends])].astype(np.int32)
            results.append(pa.table([
                pa.array(block.ids, mask=block.ids == _NULL_KEY), pa.array(block.sizes),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans),
                pa.Array.from_buffers(pa.binary(), len(block.ids), [None, pa.py_buffer(kept), pa.py_buffer(block.text[~gone])]),
            ], names=["id", "n_bytes", "spans", "kept"]))
        return pa.concat_tables(results)

    return blocks.groupBy("block").cogroup(ranges.groupBy("block")).applyInArrow(
        run, "id bigint, n_bytes bigint, spans array<struct<start: int, stop: int>>, kept binary")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                             bin_bytes: int = BIN_BYTES) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which a document with a smaller key holds too.

    Strings are judged on the texts as they came.  ``length`` is an even number of at
    least 24.  Returns one row per row of ``docs``: its key, ``n_bytes``, ``spans``
    (``start`` and ``stop`` of each run of removed bytes of the UTF-8 text) and ``kept``
    (the other bytes; a cut may part a character).  A NULL text counts as empty and a
    NULL key as the smallest; rows with equal keys don't take from each other.
    """
    if length % 2 or length < 24:
        raise ValueError("length must be an even number of at least 24")
    stages = Stages(docs, "passages")
    blocks = stages.put(pack_blocks(mark_copies(docs, key, text, stages)))
    anchor = anchor_size(blocks.agg(F.sum("bytes")).first()[0] or 0, length)
    seen = block_anchors(blocks, length, anchor).selectExpr(
        "anchor", "block", "places", "count(*) over (partition by anchor) > 1 or several as shared",
        "sum(places) over (partition by anchor) as total")
    shared = stages.put(seen.where("shared").select("anchor", "block", "places", (F.col("total") > bin_bytes // 4).alias("common")))
    # A place with a common anchor takes a whole string, others a few bytes each.
    size = shared.select(F.sum(F.col("places").cast("bigint") * F.when(F.col("common"), length).otherwise(4))).first()[0] or 0
    strings = cut_strings(blocks, shared.drop("places"), length, anchor, 1 + size // bin_bytes)
    ranges = stages.put(repeated_ranges(strings, length))
    return _left_over(blocks, ranges, length).withColumnRenamed("id", key)
