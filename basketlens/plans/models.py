"""Behaviour models: a churn classifier and a k-means customer segmentation.

Both train with Spark ML on the per-user feature table, so fitting and
scoring are distributed over users; only model parameters (coefficients,
k centres) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.conform import clean_orders
from basketlens.operators.features import user_master_features
from basketlens.session import stored
from basketlens.sources.warehouse import Warehouse

# Features that do not reveal the churn proxy (the largest gap and anything
# derived from gaps are left out).
CHURN_FEATURES = ["total_orders", "max_order_number", "total_products", "unique_products",
                  "total_order_check", "avg_basket_size", "reorder_ratio", "unique_department",
                  "unique_aisle", "frequency"]
SEGMENT_FEATURES = ["total_orders", "avg_order_gap", "avg_basket_size", "reorder_ratio", "unique_department"]


def held_out_flag(user_id: Column, seed: int, fifths: int = 5) -> Column:
    """A fixed pseudo-random fifth of users, drawn from a seeded hash of the id."""
    return F.pmod(F.xxhash64(user_id, F.lit(seed)), F.lit(fifths)) == 0


def churn_prediction(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame, products: DataFrame,
                     seed: int = 42) -> DataFrame:
    """Fit a logistic churn model on four fifths of users and score every user.

    Writes the fitted pipeline, the scores and a metrics table with the
    held-out area under the ROC curve.
    """
    spark = warehouse.spark
    master = user_master_features(clean_orders(orders_raw), lines, products)
    data = (master.select("user_id", "churned", *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES])
            .fillna(0.0, CHURN_FEATURES)
            .withColumn("held_out", held_out_flag(F.col("user_id"), seed))
            .withColumn("label", F.col("churned").cast("double")))
    data = warehouse.write("churn_training_data", data)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(data.where(~F.col("held_out")))
    model_path = f"{warehouse.root}/churn_model"
    model.write().overwrite().save(model_path)
    scored = model.transform(data)
    held = scored.where(F.col("held_out"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(held)
    metrics = spark.createDataFrame([(float(auc), held.count(), model_path)],
                                    "held_out_auc double, held_out_users bigint, model_path string")
    scores = scored.select("user_id", "churned", "held_out",
                           vector_to_array("probability")[1].alias("churn_probability"))
    warehouse.write("churn_metrics", metrics)
    return warehouse.write("churn_scores", scores)


def _filled(master: DataFrame, columns: list[str]) -> DataFrame:
    """The feature columns as doubles with NULL as 0."""
    return master.select("user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                      for c in columns])


def _standardised(filled: DataFrame, columns: list[str]) -> DataFrame:
    """Filled features, each scaled to mean 0 and population deviation 1."""
    stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    scaled = []
    for c in columns:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        scaled.append((((F.col(c) - mean) / sd) if sd > 0 else F.lit(0.0)).alias(c))
    return filled.select("user_id", *scaled)


def _nearest(columns: list[str], centres: dict[int, list[float]]) -> tuple[Column, Column]:
    """(cluster, distance) of the nearest centre, as Spark expressions."""
    dists = []
    for cid, centre in sorted(centres.items()):
        sq = sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(columns, centre)), F.lit(0.0))
        dists.append(F.struct(sq.alias("d2"), F.lit(cid).alias("cluster")))
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    return best["cluster"], F.sqrt(best["d2"])


def _squared_distance(columns: list[str], centre: Column) -> Column:
    """Squared distance to a centre that differs by row."""
    return sum(((F.col(c) - centre[i]) ** 2 for i, c in enumerate(columns)), F.lit(0.0))


def customer_segmentation_model(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame,
                                products: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster users into k groups on standardised behaviour features.

    Spark ML's k-means gives the starting centres; Lloyd steps in plain
    DataFrame expressions then run until no other centre is nearer to any user
    by more than a trifle, so every centre is the mean of its members.  That
    ends, as each step brings the users nearer to their centres.  A cluster that
    loses all its members starts again at the user furthest from a centre.
    Each step is one distributed pass with a lineage cut.
    """
    spark = warehouse.spark
    master = user_master_features(clean_orders(orders_raw), lines, products)
    # Written once: the scaling statistics, the scaled features and the raw
    # cluster means all read this table instead of recomputing the features.
    filled = stored(_filled(master, SEGMENT_FEATURES), "segmentation_inputs")
    z = _standardised(filled, SEGMENT_FEATURES)
    vectors = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
    centres = {i: [float(v) for v in c] for i, c in enumerate(model.clusterCenters())}
    cluster, _ = _nearest(SEGMENT_FEATURES, centres)
    assigned = stored(z.withColumn("cluster", cluster), "segments")
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()
        centres = {r["cluster"]: [r[c] for c in SEGMENT_FEATURES] for r in means}
        cluster, distance = _nearest(SEGMENT_FEATURES, centres)
        own = F.sqrt(_squared_distance(SEGMENT_FEATURES, F.create_map(*[x for i, centre in centres.items() for x in (
            F.lit(i), F.array(*map(F.lit, centre)))])[F.col("cluster")]))
        moved = assigned.withColumn("next", F.when(own - distance > 1e-9, cluster).otherwise(F.col("cluster")))
        empty = sorted(set(range(k)) - set(centres))
        if empty:
            # One user each, unless all users already sit on their centres.
            far = moved.withColumn("d", distance).where("d > 0").orderBy(F.col("d").desc(), "user_id").limit(1).collect()
            if far:
                moved = moved.withColumn("next", F.when(F.col("user_id") == far[0]["user_id"], empty[0]).otherwise(F.col("next")))
        if moved.where(F.col("next") != F.col("cluster")).isEmpty():
            break
        assigned = stored(moved.select("user_id", *SEGMENT_FEATURES, F.col("next").alias("cluster")), "segments")
    members = assigned.select("user_id", F.col("cluster").cast("int").alias("cluster"),
                              own.alias("distance"))
    centre_rows = [(i, *centres[i]) for i in sorted(centres)]
    centre_df = spark.createDataFrame(
        centre_rows, "cluster int, " + ", ".join(f"{c} double" for c in SEGMENT_FEATURES))
    raw_means = (filled.join(members.select("user_id", "cluster"), "user_id")
                 .groupBy("cluster").agg(F.count(F.lit(1)).alias("members"),
                                         *[F.avg(c).alias(f"mean_{c}") for c in SEGMENT_FEATURES]))
    warehouse.write("segment_centres", centre_df.join(raw_means, "cluster", "left"))
    return warehouse.write("segment_members", members)
