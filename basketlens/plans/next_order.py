"""Models of a user's next order: when it comes and which products it repeats.

Both learn from each user's last order what their earlier ones foretold, on four
fifths of the users, and are judged on the rest.  The fitted model then predicts the
coming order from all orders.  Features are grouped per user or per user and product,
and Spark ML fits them where they lie.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.conform import clean_orders
from basketlens.operators.profiles import order_basket_sizes
from basketlens.plans.models import held_out_flag
from basketlens.session import stored
from basketlens.sources.warehouse import Warehouse

# The feed caps gaps at so many days.
LONGEST_GAP = 30.0
TIMING_FEATURES = ["orders", "mean_gap", "median_gap", "shortest_gap", "longest_gap", "spread", "last_gap", "last_gaps",
                   "mean_basket", "last_basket", "last_dow"]
REORDER_FEATURES = ["times", "share", "since_last", "freshness", "streak", "baskets", "mean_basket", "repeat_rate"]


def numbered_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with their basket size and ``from_end``, 1 for the user's last order."""
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("order_number"), F.desc("order_id"))
    return orders.select("order_id", "user_id", "order_dow", "days_since_prior_order", F.row_number().over(newest_first).alias("from_end")).join(
        order_basket_sizes(lines), "order_id", "left")


def timing_features(numbered: DataFrame, skipped: int) -> DataFrame:
    """Per user, the gaps and baskets of all orders but the ``skipped`` latest; -1 where unknown."""
    gap, age = F.col("days_since_prior_order"), F.col("from_end")
    known = numbered.where(age > skipped)
    per_user = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(gap).alias("mean_gap"), F.median(gap).alias("median_gap"), F.min(gap).alias("shortest_gap"),
        F.max(gap).alias("longest_gap"), F.stddev_pop(gap).alias("spread"), F.min_by(gap, age).alias("last_gap"),
        F.avg(F.when(age <= skipped + 3, gap)).alias("last_gaps"), F.avg("basket_size").alias("mean_basket"),
        F.min_by("basket_size", age).alias("last_basket"), F.min_by("order_dow", age).alias("last_dow"))
    return per_user.select("user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in TIMING_FEATURES])


def next_order_timing(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame, seed: int = 42) -> DataFrame:
    """Predict the days before each user's last order from the earlier ones, and those before the coming one.

    Trees are boosted on the absolute error.  Writes the model, the held-out error beside
    that of the median gap, and ``coming_orders``.
    """
    numbered = stored(numbered_orders(clean_orders(orders_raw), lines), "numbered_orders")
    target = numbered.where("from_end = 1 and days_since_prior_order is not null").select(
        "user_id", F.col("days_since_prior_order").alias("actual_days"))
    data = warehouse.write("timing_training_data", timing_features(numbered, 1).join(target, "user_id").withColumn(
        "held_out", held_out_flag(F.col("user_id"), seed)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=TIMING_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="actual_days", lossType="absolute", maxIter=20, maxDepth=4, stepSize=0.3, seed=seed),
    ]).fit(data.where("not held_out"))
    model.write().overwrite().save(f"{warehouse.root}/timing_model")

    days = F.greatest(F.lit(0.0), F.least(F.lit(LONGEST_GAP), F.col("prediction"))).alias("predicted_days")
    scores = warehouse.write("timing_scores", model.transform(data).select("user_id", "actual_days", "held_out", days))
    median = data.where("not held_out").agg(F.percentile_approx("actual_days", 0.5)).scalar()
    warehouse.write("timing_metrics", scores.where("held_out").agg(
        F.count(F.lit(1)).alias("held_out_users"), F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("mean_error"),
        F.avg(F.abs(median - F.col("actual_days"))).alias("median_error")))
    warehouse.write("coming_orders", model.transform(timing_features(numbered, 0)).select("user_id", days))
    return scores


def numbered_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per user and order number with lines: ``items`` and ``from_end``, 1 for the latest."""
    baskets = orders.select("order_id", "user_id", "order_number").join(lines.select("order_id", "product_id"), "order_id").groupBy(
        "user_id", "order_number").agg(F.collect_set("product_id").alias("items"))
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("order_number"))
    return baskets.select("user_id", "items", F.row_number().over(newest_first).alias("from_end"))


def reorder_features(baskets: DataFrame, skipped: int) -> DataFrame:
    """Per user and product bought before the ``skipped`` latest baskets: how often, how lately and how steadily.

    ``repeat_rate`` is the share of later baskets in which buyers of the product took it again.
    """
    known = baskets.where(F.col("from_end") > skipped).withColumn("age", F.col("from_end") - skipped)
    users = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("baskets"), F.avg(F.size("items")).alias("mean_basket"))
    bought = known.select("user_id", "age", F.explode("items").alias("product_id")).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("times"), F.min("age").alias("since_last"), F.max("age").alias("since_first"),
        F.count_if(F.col("age") <= 3).alias("streak"))
    # A little weight on an even chance steadies rare products.
    rates = bought.groupBy("product_id").agg(
        ((F.sum(F.col("times") - 1) + 1) / (F.sum(F.col("since_first") - 1) + 10)).alias("repeat_rate"))
    return bought.join(users, "user_id").join(rates, "product_id").withColumns({
        "share": F.col("times") / F.col("baskets"), "freshness": 1 / F.col("since_last")}).select(
        "user_id", "product_id", *[F.col(c).cast("double").alias(c) for c in REORDER_FEATURES])


def reorder_prediction(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame, seed: int = 42) -> DataFrame:
    """The chance that each product a user has bought is in their latest basket, judged from the earlier ones.

    Writes the model, the held-out area under the ROC curve, and ``coming_baskets``: the
    chances for the next basket, from all baskets.
    """
    baskets = stored(numbered_baskets(clean_orders(orders_raw), lines), "numbered_baskets")
    target = baskets.where("from_end = 1").select("user_id", F.explode("items").alias("product_id"), F.lit(1).alias("again"))
    data = warehouse.write("reorder_training_data", reorder_features(baskets, 1).join(target, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", *REORDER_FEATURES, F.coalesce("again", F.lit(0)).alias("bought_again"),
        held_out_flag(F.col("user_id"), seed).alias("held_out")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=REORDER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="bought_again", maxIter=50, regParam=0.001),
    ]).fit(data.where("not held_out"))
    model.write().overwrite().save(f"{warehouse.root}/reorder_model")

    chance = vector_to_array("probability")[1].alias("reorder_probability")
    scores = warehouse.write("reorder_scores", model.transform(data).select("user_id", "product_id", "bought_again", "held_out", chance))
    held = scores.where("held_out")
    auc = BinaryClassificationEvaluator(labelCol="bought_again", rawPredictionCol="reorder_probability").evaluate(held)
    warehouse.write("reorder_metrics", held.agg(F.lit(float(auc)).alias("held_out_auc"), F.count_distinct("user_id").alias("held_out_users")))
    warehouse.write("coming_baskets", model.transform(reorder_features(baskets, 0)).select("user_id", "product_id", chance))
    return scores
