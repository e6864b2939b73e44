"""Group the words of a corpus that are one edit apart under their most frequent form.

A word is cut into two disjoint chunks.  One edit leaves at least one of them
whole, and moves it by one place at most.  The other word is read at each place
where the chunk can then stand, and the two are joined on what stands there.
Short chunks are shared by very many words, so the half with the edit is cut
once more in the same way: its part without the edit belongs to the join key too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages, large_side

WORDS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def corpus_words(docs: DataFrame, key: str = "doc_id", text: str = "text", words: str = WORDS,
                 typo_every: int = 0) -> DataFrame:
    """``word`` and ``n`` (how often it occurs) for the runs of ``text`` that match ``words``, A-Z in lower case.

    With ``typo_every``, one word in so many of a document loses a letter, chosen by a
    hash of the document's key and the word, so that a corpus can be given known errors.
    """
    runs = docs.select(docs[key].cast("string").alias("id"), F.explode(
        F.regexp_extract_all(F.translate(docs[text], UPPER, LOWER), F.lit(words), F.lit(0))).alias("word"))
    if typo_every:
        mark = F.crc32(F.concat(F.coalesce("id", F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
        at = (mark % F.length("word")).cast("int")
        shorter = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
        runs = runs.select(F.when(mark % typo_every == 0, shorter).otherwise(F.col("word")).alias("word"))
    return runs.groupBy("word").agg(F.count("*").alias("n"))


def _without(word: Column, size: Column, part: int, missing: int) -> Column:
    """What an edit in one quarter of a word of ``size`` letters leaves: the other half and the quarter beside it.

    ``missing`` letters of that quarter are not there in the word at hand, so that what follows stands earlier.
    """
    start, end = F.floor(size * part / 4).cast("int"), F.floor(size * (part + 1) / 4).cast("int")
    return F.concat(F.substr(word, F.lit(1), start), F.lit("\n"), F.substr(word, end + 1 - missing))


def near_words(words: DataFrame, stages: Stages) -> DataFrame:
    """Both orders ``word``, ``near`` of all pairs in a column of distinct words that one edit separates."""
    size = F.length("word")

    def filed(missing: int) -> DataFrame:
        """The words under the keys of words that are longer by ``missing`` letters."""
        keys = F.array(*[F.struct(F.lit(part).alias("part"), _without(F.col("word"), size + missing, part, missing).alias("rest"))
                         for part in range(4)])
        return words.select(F.col("word").alias("near"), (size + missing).alias("size"), F.inline(keys))

    chunks = filed(0).withColumnRenamed("near", "word")
    same_size = chunks.join(large_side(filed(0)), ["size", "part", "rest"]).where("word < near")
    shorter = chunks.join(large_side(filed(1)), ["size", "part", "rest"])
    pairs = stages.put(same_size.unionByName(shorter).where(
        F.call_function("levenshtein", F.col("word"), F.col("near"), F.lit(1)) == 1).select("word", "near").distinct())
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_spellings(words: DataFrame, min_chars: int = 5, min_count: int = 3, dominance: float = 2) -> DataFrame:
    """Group the variants in a table of distinct ``word`` and their counts ``n``.

    Words of at least ``min_chars`` letters that occur ``min_count`` times take part.
    Returns ``word``, ``form`` (the most frequent word one edit away, ties to the
    smallest, if it occurs ``dominance`` times as often, else NULL), ``root`` (the end
    of the chain of forms, or the word itself), ``n``, ``n_near`` (how many words are
    one edit away) and ``form_n``.  No words give an empty table; NULL is no word.
    """
    stages = Stages(words, "spelling")
    words = stages.put(words.where((F.length("word") >= min_chars) & (F.col("n") >= min_count)).select("word", "n"))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words.select("word"), stages).join(large_side(counts), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    found = words.join(large_side(best), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.rank") >= dominance * F.col("n"), F.col("best")).alias("best"))
    found = stages.put(found.select("word", F.col("best.form").alias("form"), "n", "n_near", (-F.col("best.rank")).alias("form_n")))
    roots = _chain_ends(found.where("form is not null").select("word", F.col("form").alias("root")), stages)
    return found.join(large_side(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _chain_ends(steps: DataFrame, stages: Stages) -> DataFrame:
    """Follow ``word`` to ``root`` to the last; each pass doubles the steps taken, and counts rise along a chain."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stages.put(steps.join(large_side(further), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
