"""Draw the documents of a corpus that look most like a target set, by hashed n-gram features.

Each n-gram of words falls into one of a fixed number of buckets.  A bucket's
gain is the log ratio of its frequencies in the target and in the corpus.  A
document's weight is its mean gain; Gumbel noise from a hash of its key turns the
highest weights into a random draw in proportion to them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.llm.staging import Stages

# In UTF-8 with A-Z in lower case: words are runs of digits, letters and bytes of non-ASCII characters.
SEPARATORS = regex.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
KNOWN_FEATURES = 200_000


class Buckets(dict):
    """The bucket of each feature; forgets them when there are too many to keep."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


def ngram_pattern(words: int) -> regex.Pattern:
    """Matches runs of so many whole words in a text whose words are parted by single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


def hash_features(docs: DataFrame, text: str = "text", max_words: int = 1, buckets: int = 10_000) -> DataFrame:
    """Add ``n_words`` and ``features``: the buckets of all runs of one to ``max_words`` words of ``text``.

    Repeated runs are repeated.  A NULL or empty text has none.
    """
    source = docs.drop("n_words", "features")
    at = source.columns.index(text)
    kept = [i for i in range(len(source.columns)) if i != at]
    added = StructType.fromDDL("n_words bigint, features array<int>")
    schema = StructType([source.schema.fields[i] for i in kept] + added.fields)
    patterns = [ngram_pattern(n) for n in range(1, max_words + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(buckets)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                words, found = [], []
                for value in batch.column(at):
                    spaced = SEPARATORS.sub(b" ", (value.as_py() or "").encode().lower()).strip()
                    spans = [p.finditer(spaced, overlapped=True) for p in patterns]
                    runs = [np.fromiter((known[m[0]] for m in matches), np.int32) for matches in spans]
                    words.append(len(runs[0]))
                    found.append(np.concatenate(runs))
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i) for i in kept), pa.array(words, pa.int64()), lists], names=schema.names)

    return source.mapInArrow(run, schema)


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    counts = np.zeros(buckets, np.int64)
    for row in hashed.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed frequencies, rounded down."""
    size, own, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return [math.floor(1000 * math.log(float((t + 1) * (own + size)) / float((s + 1) * (wanted + size))))
            for s, t in zip(corpus.tolist(), target.tolist())]


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", max_words: int = 1,
             buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Rank the ``percent`` of the documents that are drawn towards the texts of ``target``.

    Returns one row per row of ``docs``: its key, ``n_features``, ``weight`` (mean
    gain, 0 without features), ``score`` (weight plus noise) and ``rank``, which counts
    the drawn documents from the highest score, ties to the smaller key, and is NULL
    for the others.  Documents of fewer than ``min_words`` words are never drawn.  A
    NULL key is the smallest; repeated rows are drawn each for itself.

    Only the counts of the buckets, a fixed number, come to the driver.
    """
    stages = Stages(docs, "resampling")
    hashed = stages.put(hash_features(docs.select(key, text), text, max_words, buckets))
    wanted = hash_features(target.select(text), text, max_words, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    gain = docs.sparkSession.sparkContext.broadcast(np.array(gains, np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            sums = np.concatenate([[0], np.cumsum(gain.value[lists.flatten().to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sizes = np.diff(ends)
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("n_words"), pa.array(sizes), pa.array(weights)],
                                             names=[key, "n_words", "n_features", "weight"])

    weighed = hashed.mapInArrow(weigh, StructType([hashed.schema[key], *StructType.fromDDL(
        "n_words bigint, n_features bigint, weight bigint").fields]))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stages.put(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    return _ranked(scored, key, percent, min_words).select(key, "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, key: str, percent: int, min_words: int) -> DataFrame:
    """Add ``rank``.  Scores are whole numbers of a narrow range, so their histogram places each score's documents."""
    able = F.col("n_words") >= min_words
    histogram = scored.where(able).groupBy("score").count().orderBy(F.desc("score")).collect()
    drawn = sum(row["count"] for row in histogram) * percent // 100
    before, starts = 0, []
    for row in histogram:
        if before >= drawn:
            break
        starts.append((row["score"], before))
        before += row["count"]
    places = scored.sparkSession.createDataFrame(starts, "score bigint, before bigint")
    chosen = scored.where(able).join(F.broadcast(places), "score").selectExpr(
        "*", f"before + row_number() over (partition by score order by `{key}`) as rank")
    rest = scored.join(F.broadcast(places.withColumn("able", F.lit(True))), "score", "left").where(
        ~able | F.col("able").isNull()).select(*scored.columns, F.lit(None).cast("bigint").alias("rank"))
    return chosen.select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(rest)
