"""Mix documents from several sources to target shares by repeating or dropping them.

A source of size ``n`` that is to make up the share ``w`` of a corpus of size
``N`` needs each of its documents ``w * N / n`` times on average.  The number of
copies of a document is a Poisson draw with that mean, made by inverting the
distribution at a hash of the document, so it depends on nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages, small_side


def uniform_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2 ** 53))


def poisson_steps(mean: Column) -> Column:
    """The chances that a Poisson draw is at most 0, 1, 2, ..., as far as a double can tell them from 1."""
    last = F.ceil(mean + F.sqrt(mean) * 9 + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("steps"))

    def step(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(mean) - F.log(k.cast("double"))
        total = so_far["total"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), F.concat(so_far["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["steps"]))


def repetition_rates(sizes: DataFrame, weights: Mapping[str, float] | None = None,
                     temperature: float = 2.0) -> DataFrame:
    """Target share and mean number of copies of each source, from its ``chars``.

    Without ``weights``, a source's share is its size to the power
    ``1 / temperature``, which lifts small sources; 1 keeps the mix as it is.
    With ``weights``, sources that they don't name get none.
    """
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(1 / temperature))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(value))).otherwise(weight)
    weighed = sizes.where("chars > 0").withColumn("weight", weight)
    total = weighed.agg(F.sum("weight").alias("weight"), F.sum("chars").alias("chars")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return weighed.select("source", "chars", share.alias("share"),
                          (share * F.lit(float(total["chars"] or 0)) / F.col("chars")).alias("rate"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: Mapping[str, float] | None = None, temperature: float = 2.0, seed: int = 0) -> DataFrame:
    """Return ``docs`` with each row repeated or dropped by its Poisson draw, in random order.

    The corpus keeps its size in characters on average, and each source comes
    to its target share.  Columns stay as they are.  A NULL source is a source
    of its own.  Rows with the same key and text get the same draw.  A source
    without any text has no size to weigh, so its rows are dropped, as are those
    of sources with weight 0; an empty table stays empty.

    A hash of document, copy and seed deals the rows out to partitions and
    sorts them there, so order and content do not depend on how the input was
    partitioned, and no source, however large, meets in one task.
    """
    stages = Stages(docs, "mixing")
    sizes = stages.put(docs.groupBy(docs[source].alias("source")).agg(
        F.sum(F.coalesce(F.length(docs[text]), F.lit(0))).alias("chars")))
    rates = stages.put(repetition_rates(sizes, weights, temperature).where("rate > 0")
                       .select("source", poisson_steps(F.col("rate")).alias("steps")))
    drawn = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[source].alias("of"),
                        F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("id"))
    drawn = drawn.join(small_side(rates), F.col("of").eqNullSafe(F.col("source")))
    u = uniform_hash(F.col("id"), F.lit("copies"))
    copies = F.size(F.filter("steps", lambda reached: reached <= u))
    repeated = (drawn.select("row", "id", copies.alias("copies")).where("copies > 0")
                .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
                .select("row", F.xxhash64("id", "copy").alias("place")))
    return repeated.repartition("place").sortWithinPartitions("place").select("row.*")
