"""Collaborative filtering: new products for every user, learned from similar users.

Implicit-feedback matrix factorisation (Spark ML's ALS) gives each user and each
product a short vector; their inner product says how well they go together.  Every
product is scored for every user, so a user misses no product for having bought many.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.conform import clean_orders
from basketlens.operators.profiles import lines_of_orders
from basketlens.plans.models import held_out_flag
from basketlens.session import stored
from basketlens.sources.warehouse import Warehouse

# Product vectors that are sent to the tasks at a time: 200,000 of 32 floats are 26 MB.
PRODUCTS_AT_A_TIME = 200_000
# Scores that a task holds at a time.
SCORES_AT_A_TIME = 4_000_000


class Purchases(NamedTuple):
    training: DataFrame   # user_id, product_id, times, held_out
    withheld: DataFrame   # user_id, product_id of the held-out users' last order numbers


def split_purchases(orders: DataFrame, lines: DataFrame, seed: int = 42) -> Purchases:
    """Withhold the purchases at the last order number of a fifth of the users who bought at two or more."""
    bought = lines_of_orders(orders, lines).where(F.col("product_id").isNotNull()).groupBy(
        "user_id", "order_number", "product_id").agg(F.count(F.lit(1)).alias("times"))
    bought = stored(bought, "purchases")
    last = bought.groupBy("user_id").agg(F.max("order_number").alias("last"), F.min("order_number").alias("first"))
    marked = bought.join(last, "user_id").withColumn(
        "held_out", (F.col("first") < F.col("last")) & held_out_flag(F.col("user_id"), seed))
    is_withheld = F.col("held_out") & (F.col("order_number") == F.col("last"))
    training = marked.where(~is_withheld).groupBy("user_id", "product_id").agg(
        F.sum("times").alias("times"), F.first("held_out").alias("held_out"))
    return Purchases(stored(training, "training_purchases"), marked.where(is_withheld).select("user_id", "product_id"))


def numbered(ids: DataFrame, name: str) -> DataFrame:
    """Give the distinct values of a one-column table numbers from 0 without gaps, as the factorisation needs them.

    Each written part counts its own rows, and starts where the parts before it end.
    """
    rows = stored(ids.distinct().withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33).alias("part")
    sizes = rows.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    return rows.select("*", part).join(F.broadcast(starts), "part").select(
        *ids.columns, (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).cast("int").alias(name))


def best_new_products(users: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The k products of the highest score for each user, without those that the user has.

    ``users`` has ``user_id``, ``features`` and ``bought`` (array of product ids);
    ``products`` has ``product_id`` and ``features``.  Ties go to the smaller id.  The
    products are compared in parts of bounded size, so their number has no limit.
    """
    products = stored(products.select("product_id", "features"), "product_vectors")
    parts = -(-products.count() // PRODUCTS_AT_A_TIME)
    found = [_best_of(users, rows, k) for i in range(parts) if (rows := products.where(
        F.pmod(F.xxhash64("product_id"), F.lit(parts)) == i).orderBy("product_id").toArrow())]
    if not found:
        return users.sparkSession.createDataFrame([], "user_id bigint, product_id bigint, score double, rank int")
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_of(users: DataFrame, products: pa.Table, k: int) -> DataFrame:
    ids = products.column("product_id").to_numpy()
    vectors = np.array(products.column("features").to_pylist(), np.float32).reshape(len(ids), -1)
    sent = users.sparkSession.sparkContext.broadcast((ids, vectors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = sent.value
        step = max(1, SCORES_AT_A_TIME // len(ids))
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                scores = np.array(batch.column("features").to_pylist(), np.float32) @ vectors.T
                bought = batch.column("bought")
                row = np.repeat(np.arange(len(batch)), bought.value_lengths().to_numpy())
                product = bought.flatten().to_numpy()
                at = np.minimum(np.searchsorted(ids, product), len(ids) - 1)
                known = ids[at] == product
                scores[row[known], at[known]] = -np.inf
                # Stable, so that ties stay in the order of the ids.
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(scores, top, axis=1)
                left = np.isfinite(best)
                yield pa.record_batch([
                    batch.column("user_id").take(pa.array(np.nonzero(left)[0])), pa.array(ids[top[left]]),
                    pa.array(best[left].astype(np.float64))], names=["user_id", "product_id", "score"])

    return users.select("user_id", "features", "bought").mapInArrow(run, "user_id bigint, product_id bigint, score double")


def user_recommendations(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame, k: int = 10, rank: int = 32,
                         seed: int = 42) -> DataFrame:
    """Recommend k products that each user hasn't bought yet, and measure how many are in withheld orders.

    Writes the fitted model, the recommendations, and ``recommendation_metrics``: the
    held-out users, how many recommended products are among their withheld
    purchases, and how many would be if everyone got the most popular new products.
    """
    spark = warehouse.spark
    training, withheld = split_purchases(clean_orders(orders_raw), lines, seed)
    buyers = training.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("buyers"))
    users = training.groupBy("user_id").agg(F.collect_list("product_id").alias("bought"), F.first("held_out").alias("held_out"))
    if training.isEmpty():
        return spark.createDataFrame([], "user_id bigint, product_id bigint, rank int, score double, held_out boolean")

    user_numbers = stored(numbered(training.select("user_id"), "user"), "user_numbers")
    product_numbers = stored(numbered(training.select("product_id"), "product"), "product_numbers")
    ratings = stored(training.join(product_numbers, "product_id").join(user_numbers, "user_id").select(
        "user", "product", F.col("times").cast("float").alias("times")), "ratings")
    model = ALS(userCol="user", itemCol="product", ratingCol="times", implicitPrefs=True, rank=rank, maxIter=10,
                regParam=0.1, alpha=1.0, seed=seed).fit(ratings)
    model_path = f"{warehouse.root}/recommendation_model"
    model.write().overwrite().save(model_path)

    vectors = model.userFactors.withColumnRenamed("id", "user").join(user_numbers, "user").select("user_id", "features")
    product_vectors = model.itemFactors.withColumnRenamed("id", "product").join(product_numbers, "product")
    best = best_new_products(vectors.join(users, "user_id"), product_vectors, k)
    result = warehouse.write("user_recommendations", best.join(users.select("user_id", "held_out"), "user_id").select(
        "user_id", "product_id", "rank", "score", "held_out"))

    popular = best_new_products(users.where("held_out").withColumn("features", F.array(F.lit(1.0))),
                                buyers.select("product_id", F.array("buyers").alias("features")), k)
    hits, popular_hits = (found.join(withheld, ["user_id", "product_id"], "left_semi").count() for found in (result, popular))
    warehouse.write("recommendation_metrics", spark.createDataFrame(
        [(users.where("held_out").count(), hits, popular_hits, model_path)],
        "held_out_users bigint, hits bigint, popular_hits bigint, model_path string"))
    return result
