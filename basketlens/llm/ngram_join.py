"""Find documents whose sets of word n-grams are similar, by MinHash banding.

Texts with the same words are one class and are compared once.  Each class is
filed under one hash per band of its MinHash signature; classes that share a
band are compared on their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.staging import Stages, small_side
from basketlens.llm.tiles import smallest_reachable

# Classes of one band hash that are compared in one task; more are split into tiles.
TILE_CLASSES = 400


def choose_bands(threshold: float, recall: float, max_hashes: int = 100) -> tuple[int, int]:
    """Number of bands and rows per band that find a pair at the threshold with the given chance.

    Of the choices within ``max_hashes`` it takes the one with most rows per
    band, as that brings the fewest dissimilar pairs together.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-min(threshold ** rows, 1 - 1e-12)))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}")
    return best


def word_hashes(text: Column) -> Column:
    """A hash of each word, in order: runs of letters and digits in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of several texts, and where each text's begin and end.

    ``words`` holds the word hashes of all texts, divided at ``offsets``.  A
    text of fewer words than ``size`` has one n-gram, of all its words.
    """
    factors = np.random.default_rng(1).integers(1, 2 ** 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    padded = np.concatenate([words.astype(np.uint64), np.zeros(size, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(factors):
        grams += padded[k:k + len(words)] * factor
    lengths = np.diff(offsets)
    for text in np.nonzero((lengths > 0) & (lengths < size))[0]:
        own = padded[offsets[text]:offsets[text + 1]]
        grams[offsets[text]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    counts = np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    keep = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    grams = grams[keep]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0x9E3779B97F4A7C15)
    return grams ^ (grams >> np.uint64(29)), ends


def band_hashes(grams: np.ndarray, ends: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band of the smallest hashes of its n-grams; every text must have one."""
    random = np.random.default_rng(2)
    out = np.zeros((len(ends) - 1, bands), np.uint64)
    for band in range(bands):
        for factor in random.integers(1, 2 ** 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1):
            smallest = np.minimum.reduceat(grams * factor, ends[:-1])
            out[:, band] = (out[:, band] ^ (smallest >> np.uint64(17)) ^ smallest) * np.uint64(0xD6E8FEB86659FD93)
        out[:, band] += np.uint64(band)
    return out.view(np.int64)


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``raw`` and ``class`` of each row, with the band hashes; a text without words has no class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):  # few enough for the processor's cache
                batch = whole.slice(start, 64)
                lists = batch.column("words")
                words, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
                grams, ends = ngram_hashes(words, offsets - offsets[0], size)
                full = np.diff(ends) > 0
                hashes = band_hashes(grams, np.concatenate([ends[:-1][full], ends[-1:]]), bands, rows) if full.any() \
                    else np.zeros((0, bands), np.int64)
                places = pa.array(np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in ("id", "raw", "class")), pa.ListArray.from_arrays(places, pa.array(hashes.ravel()))],
                    names=["id", "raw", "class", "bands"])

    return docs.mapInArrow(run, "id bigint, raw bigint, class bigint, bands array<bigint>")


def _compare(threshold: float, size: int):
    """Compare the classes of one band hash, or of two tiles of them."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        bucket, left, right = (k.as_py() for k in key)
        group = group.combine_chunks()
        lists = group.column("words").chunk(0)
        grams, ends = ngram_hashes(lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py(), size)
        sets = [np.unique(grams[a:b]) for a, b in zip(ends, ends[1:])]
        sizes = np.array([len(s) for s in sets])
        common = np.zeros((len(sets), len(sets)))
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.cumsum(seen > 1) - 1
        shared = seen[gram] > 1
        owner, gram = owner[shared], number[gram[shared]]
        order = np.argsort(gram, kind="stable")
        owner, gram = owner[order], gram[order]
        for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
            a, b = np.searchsorted(gram, [first, first + 4096])
            held = np.zeros((len(sets), min(4096, int(gram[-1]) + 1 - first)), np.float32)
            held[owner[a:b], gram[a:b] - first] = 1
            common += held @ held.T
        linked = common / np.maximum(sizes[:, None] + sizes - common, 1) >= threshold
        np.fill_diagonal(linked, False)
        tile = group.column("tile").to_numpy()
        if left != right:
            linked &= tile[:, None] != tile
        # A pair that shares several band hashes is counted under the smallest.
        earlier: dict[int, list[int]] = {}
        for row, buckets in enumerate(group.column("buckets").to_pylist()):
            for other in buckets:
                if other < bucket:
                    earlier.setdefault(other, []).append(row)
        for rows in earlier.values():
            if len(rows) > 1:
                linked[np.ix_(rows, rows)] = False
        found = linked.any(axis=1)
        classes, copies = group.column("class").to_numpy(), group.column("copies").to_numpy()
        return pa.table({"class": classes[found], "links": (linked @ copies)[found].astype(np.int64),
                         "peer": classes[smallest_reachable(len(sets), *np.nonzero(linked))][found]})

    return run


def _grouped(docs: DataFrame, key: str, text: str, threshold: float, size: int, recall: float,
             stages: Stages) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``raw`` (hash of the text as it is), ``class``, ``class_id``, ``n_links``."""
    bands, rows = choose_bands(threshold, recall)
    hashed = docs.select(docs[key].cast("bigint").alias("id"), F.xxhash64(docs[text]).alias("raw"),
                         word_hashes(docs[text]).alias("words"))
    hashed = hashed.withColumn("class", F.when(F.size("words") > 0, F.xxhash64("words")))
    signed = stages.put(_signatures(hashed, size, bands, rows))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "raw")).alias("first")
    classes = stages.put(signed.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.count("*").alias("copies"), first, F.any_value("bands").alias("bands"))
        .select("class", "copies", "first.id", "first.raw", "bands"))

    filed = classes.select("class", F.explode("bands").alias("bucket"))
    mixed = F.xxhash64("class")
    buckets = filed.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(mixed).alias("a"),
                                          F.bit_xor(F.xxhash64(mixed)).alias("b")).where("n > 1")
    # Bands that bring the same classes together need only one comparison.
    buckets = stages.put(buckets.groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    members = filed.join(small_side(buckets), "bucket")
    candidates = stages.put(members.groupBy("class").agg(F.collect_set(F.struct("bucket", "n")).alias("filed"))
                            .join(classes.drop("bands"), "class"))

    # A row is found by its key and the hash of its text, so that only the texts of candidates are split into words.
    wanted = candidates.select("class", F.col("id").alias("first_id"), "raw")
    texts = docs.select(docs[key].cast("bigint").alias("id"), docs[text].alias("text"))
    texts = texts.join(small_side(wanted), F.col("id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("raw")))
    full = texts.select("class", word_hashes(F.col("text")).alias("words")).dropDuplicates(["class"]).join(
        candidates.select("class", "copies", "filed"), "class")

    tiles = F.ceil(F.col("n") / TILE_CLASSES).cast("int")
    tiled = full.select("class", "copies", "words", F.col("filed.bucket").alias("buckets"), F.inline("filed")).withColumn(
        "tile", F.pmod(F.xxhash64("class"), tiles).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    pairs = tiled.select("bucket", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"),
                         "tile", "class", "copies", "words", "buckets")
    links = stages.put(pairs.groupBy("bucket", "left", "right").applyInArrow(
        _compare(threshold, size), "class bigint, links bigint, peer bigint"))

    groups = connected_components(links.select(F.col("class").alias("a"), F.col("peer").alias("b")), stages)
    counted = classes.select("class", "copies", "id").join(
        links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left").join(
        groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = counted.groupBy("component").agg(F.min("id").alias("class_id"))
    result = stages.put(counted.join(smallest, "component").select(
        "class", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.drop("bands").join(result, "class", "left")


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, size: int = 5,
                 recall: float = 0.999) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: its key, ``n_links`` (other rows with a
    similar text, copies included), ``class_id`` (smallest key that links lead
    to, its own included) and ``text_class`` (a hash of the text's words,
    equal for copies).  Case and punctuation don't count.  A text without words, or a
    NULL one, is similar to none: ``n_links`` 0, ``class_id`` its own key and
    ``text_class`` NULL.  NULL keys are ignored in the smallest, and repeated
    keys are rows like others.  An empty table gives an empty result.

    A pair at the threshold is found with the chance ``recall``, more similar
    ones with a higher one; pairs found are verified on their full sets.  A
    band hash that many classes share is split into tiles, and each task
    returns one row per class, however many links it finds.
    """
    groups = _grouped(docs, key, text, threshold, size, recall, Stages(docs, "ngram_join"))
    return groups.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("class_id", "id").alias("class_id"), F.col("class").alias("text_class"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                     size: int = 5, recall: float = 0.999) -> DataFrame:
    """Return ``docs`` with one row of each group that ``join_similar`` finds.

    That is the row with the smallest key (NULL last); a hash of the text
    decides between rows with the same key, and of equal rows one stays.
    Texts without words all stay.
    """
    stages = Stages(docs, "ngram_join")
    groups = stages.put(_grouped(docs, key, text, threshold, size, recall, stages))
    with_words = groups.where(F.col("class").isNotNull())
    first = with_words.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "raw")).alias("row"))
    chosen = stages.put(first.select("row.id", "row.raw").unionByName(
        groups.where(F.col("class").isNull()).select("id", "raw")).distinct())

    def among(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        same = rows[key].cast("bigint").eqNullSafe(listed["id"]) & (F.xxhash64(rows[text]) == listed["raw"])
        return rows.join(small_side(listed), same, how)

    kept = among(docs, chosen, "left_semi")
    repeated = stages.put(with_words.groupBy("id", "raw").count().where("count > 1").select("id", "raw"))
    stages.clear(keep=2)
    if repeated.isEmpty():
        return kept
    return among(kept, repeated, "left_anti").unionByName(
        among(kept, repeated, "left_semi").dropDuplicates([key, text]))
