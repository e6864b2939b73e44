"""Promotions per user, and how well product recommendations would have done."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.affinity import order_baskets, product_recommendations, product_support
from basketlens.session import stored


def promotion_plan(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each user's usual weekday and hour, the product they buy most and a new one to suggest.

    The staple is in most of the user's orders.  The suggestion is the partner that the
    recommendations of all their products back with most orders in sum, and that they never
    bought.  Only catalogued products qualify; ties go to the lower value or id.
    """
    habits = orders.groupBy("user_id").agg(F.mode("order_dow", True).alias("best_dow"), F.mode("order_hour_of_day", True).alias("best_hour"))
    baskets = order_baskets(lines).join(orders.select("order_id", "user_id"), "order_id")
    bought = stored(baskets.select("user_id", F.explode("items").alias("product_id")).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders")), "bought_products")
    # At most a few partners per product, so a product that most users buy is no burden.
    partners = product_recommendations(lines).select("product_id", "recommended_id", "pair_orders")
    backed = bought.join(partners, "product_id").select("user_id", F.col("recommended_id").alias("product_id"), "pair_orders")
    none = F.lit(None).cast("long")
    # One grouping tells what the user bought from what is only suggested.
    ranked = (bought.withColumn("pair_orders", none).unionByName(backed.withColumn("orders", none))
              .groupBy("user_id", "product_id").agg(F.sum("orders").alias("orders"), F.sum("pair_orders").alias("pair_orders"))
              .join(products.select("product_id", "product_name"), "product_id"))
    own = F.col("orders").isNotNull()
    best = ranked.groupBy("user_id").agg(
        F.min(F.when(own, F.struct(-F.col("orders"), "product_id", "product_name"))).alias("staple"),
        F.min(F.when(~own, F.struct(-F.col("pair_orders"), "product_id", "product_name"))).alias("suggested"))
    return habits.join(best, "user_id", "left").select(
        "user_id", "best_dow", "best_hour", F.col("staple.product_id").alias("staple_id"), F.col("staple.product_name").alias("staple_name"),
        F.col("suggested.product_id").alias("suggested_id"), F.col("suggested.product_name").alias("suggested_name"))


def recommendation_backtest(orders: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """How often a recommended partner is in users' latest baskets, beside the most popular products.

    The latest order with lines of every user who has two or more is withheld, and
    recommendations come from all other lines.  Each product of a withheld basket then
    shows its partners by rank, and the popular product of that rank other than itself.
    """
    filled = orders.join(lines.select("order_id"), "order_id", "left_semi")
    latest = stored(filled.groupBy("user_id").agg(F.max(F.struct("order_number", "order_id")).alias("last"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("last.order_id"), "withheld_orders")
    training = lines.join(latest, "order_id", "left_anti")
    top = (product_support(order_baskets(training)).orderBy(F.desc("support"), "product_id").limit(k + 1)
           .agg(F.array_sort(F.collect_list(F.struct(-F.col("support"), "product_id"))).alias("top"))
           .select(F.col("top.product_id").alias("popular")))
    cases = (order_baskets(lines.join(latest, "order_id", "left_semi")).select("items", F.explode("items").alias("product_id"))
             .join(product_recommendations(training, k).select("product_id", "recommended_id", "rank"), "product_id")
             .join(F.broadcast(top)))  # one row
    popular = F.get(F.filter("popular", lambda p: p != F.col("product_id")), F.col("rank") - 1)
    counts = cases.groupBy("rank").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if(F.array_contains("items", F.col("recommended_id"))).alias("hits"),
        F.count_if(F.array_contains("items", popular)).alias("popular_hits"))
    return counts.select("*", (F.col("hits") / F.col("shown")).alias("hit_rate"), (F.col("popular_hits") / F.col("shown")).alias("popular_hit_rate"))
