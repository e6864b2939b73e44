"""Product affinity: co-purchased pairs, recommendations, frequent sets and rules.

The lines are read once and reduced to baskets: one sorted array of different
products per order.  Pairs are then built inside each array, without joining
orders to themselves, and counted with partial aggregation.  Set counting follows
Apriori: a set can only be frequent if all its subsets are, so products and pairs
below the minimum are dropped before larger sets are built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.ratios import r4
from basketlens.session import stored


def order_baskets(lines: DataFrame) -> DataFrame:
    """``order_id`` and ``items``: the order's different products in order; NULL products are left out."""
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def product_support(baskets: DataFrame) -> DataFrame:
    """Orders containing each product."""
    return baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))


def array_pairs(df: DataFrame, items: str, *keep: str) -> DataFrame:
    """``a``, ``b`` for every two entries of a sorted array, a before b, and the columns to keep."""
    firsts = df.select(*keep, items, F.posexplode(items).alias("at", "a"))
    return firsts.select(*keep, "a", F.explode(F.slice(items, F.col("at") + 2, F.size(items))).alias("b"))


def pair_counts(baskets: DataFrame, min_support) -> DataFrame:
    """a, b, orders containing both, for pairs with at least ``min_support`` orders."""
    return (array_pairs(baskets, "items").groupBy("a", "b").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_support))


def product_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders."""
    return named_pairs(pair_counts(order_baskets(lines), min_orders))


def named_pairs(pairs: DataFrame) -> DataFrame:
    """Pair counts under the column names of the pairs table."""
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("support").alias("pair_orders"))


def product_recommendations(lines: DataFrame, k: int = 5, min_orders: int = 2) -> DataFrame:
    """Top k partners per product by co-purchase orders, ties to the lower partner id.

    The baskets are written once, for the pairs and for the orders of each product.
    The rank filter is planned as a per-group limit, so each task keeps at
    most k partners per product before the final shuffle.
    """
    baskets = stored(order_baskets(lines), "baskets")
    return recommendations_from_pairs(stored(pair_counts(baskets, min_orders), "pairs"), product_support(baskets), k)


def recommendations_from_pairs(pairs: DataFrame, support: DataFrame, k: int = 5) -> DataFrame:
    """Top k partners per product from pair counts (a, b, support) and product support."""
    both = (pairs.select(F.col("a").alias("product_id"), F.col("b").alias("recommended_id"), "support")
            .unionByName(pairs.select(F.col("b").alias("product_id"), F.col("a").alias("recommended_id"),
                                      "support")))
    w = Window.partitionBy("product_id").orderBy(F.col("support").desc(), F.col("recommended_id"))
    top = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    orders_of = support.withColumnRenamed("support", "product_orders")
    return (top.join(orders_of, "product_id", "inner")
            .select("product_id", "recommended_id", F.col("support").alias("pair_orders"),
                    r4("support", "product_orders").alias("confidence"),
                    F.col("rank").cast("int").alias("rank")))


def min_support_for(baskets: DataFrame, share: float = 0.001, floor: int = 2) -> int:
    """max(floor, ceil(share * orders))."""
    return max(floor, math.ceil(share * baskets.where("order_id is not null").count()))


def frequent_itemsets(lines: DataFrame, share: float = 0.001, floor: int = 2) -> DataFrame:
    """Sets of one to three products contained in at least the minimum number of orders.

    The minimum is ``max(floor, ceil(share * orders))``.  Triples are built
    only from frequent pairs: for each order and product a, the products b that
    form a frequent pair with a are put in an array, and of its pairs (b, c)
    the frequent ones count.
    """
    baskets = stored(order_baskets(lines), "baskets")
    return itemsets_of(baskets, min_support_for(baskets, share, floor))


def itemsets_of(baskets: DataFrame, min_support: int) -> DataFrame:
    """Frequent sets of written baskets."""
    singles = stored(product_support(baskets).where(F.col("support") >= min_support), "frequent_products")
    kept = (baskets.select("order_id", F.explode("items").alias("product_id"))
            .join(singles.select("product_id"), "product_id", "left_semi"))
    # Only baskets of two frequent products or more can hold a pair.
    kept = stored(kept.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
                  .where(F.size("items") > 1), "pruned_baskets")
    pairs = stored(pair_counts(kept, min_support), "frequent_pairs")
    keys = pairs.select("a", "b")
    partners = (array_pairs(kept, "items", "order_id").join(keys, ["a", "b"], "left_semi")
                .groupBy("order_id", "a").agg(F.array_sort(F.collect_list("b")).alias("partners")).where(F.size("partners") > 1))
    triples = (array_pairs(partners.withColumnRenamed("a", "first"), "partners", "first").join(keys, ["a", "b"], "left_semi")
               .groupBy("first", "a", "b").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support))
    none = F.lit(None).cast("long")

    def sets(df: DataFrame, *products) -> DataFrame:
        names = [p.alias(f"product_{i}") for i, p in enumerate([*products, none, none][:3], 1)]
        return df.select(F.lit(len(products)).alias("size"), *names, F.col("support").alias("support_orders"))

    return (sets(singles, F.col("product_id")).unionByName(sets(pairs, F.col("a"), F.col("b")))
            .unionByName(sets(triples, F.col("first"), F.col("a"), F.col("b"))))


def association_rules(lines: DataFrame, share: float = 0.001, floor: int = 2,
                      min_confidence: float = 0.05) -> DataFrame:
    """Rules antecedent -> consequent from frequent sets of two or three products.

    confidence = support(set) / support(antecedent); lift = confidence /
    (support(consequent) / orders).  Every subset of a frequent set is
    frequent, so the antecedent's support is looked up among the sets.
    """
    baskets = stored(order_baskets(lines), "baskets")
    n_orders = F.lit(baskets.where("order_id is not null").count())
    # The sets feed five rule shapes and two support lookups.
    sets = stored(itemsets_of(baskets, min_support_for(baskets, share, floor)), "frequent_sets")
    p1, p2, p3 = F.col("product_1"), F.col("product_2"), F.col("product_3")
    pairs = sets.where(F.col("size") == 2)
    triples = sets.where(F.col("size") == 3)
    rules = (pairs.select(F.array(p2).alias("antecedent"), p1.alias("consequent"), "support_orders")
             .unionByName(pairs.select(F.array(p1).alias("antecedent"), p2.alias("consequent"), "support_orders"))
             .unionByName(triples.select(F.array(p2, p3).alias("antecedent"), p1.alias("consequent"), "support_orders"))
             .unionByName(triples.select(F.array(p1, p3).alias("antecedent"), p2.alias("consequent"), "support_orders"))
             .unionByName(triples.select(F.array(p1, p2).alias("antecedent"), p3.alias("consequent"), "support_orders")))
    set_support = sets.where(F.col("size") <= 2).select(
        F.when(F.col("size") == 1, F.array(p1)).otherwise(F.array(p1, p2)).alias("antecedent"),
        F.col("support_orders").alias("antecedent_support"))
    single_support = sets.where(F.col("size") == 1).select(
        p1.alias("consequent"), F.col("support_orders").alias("consequent_support"))
    confidence = F.col("support_orders") / F.col("antecedent_support")
    return (rules.join(set_support, "antecedent", "inner")
            .join(single_support, "consequent", "inner")
            .select("antecedent", "consequent", "support_orders", confidence.alias("confidence"),
                    (confidence / (F.col("consequent_support") / n_orders)).alias("lift"))
            .where(F.col("confidence") >= min_confidence))
