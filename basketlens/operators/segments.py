"""Behavioural segments, category loyalty and per-segment curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.labels import (
    DEFAULT_CUTS,
    HIGH_LOYALTY,
    Cuts,
    basket_label,
    diversity_label,
    loyalty_label,
    speed_label,
)
from basketlens.functions.ratios import r4
from basketlens.operators import lifetable
from basketlens.operators.features import user_avg_basket, user_lifetime_products, user_master_features
from basketlens.operators.profiles import lines_of_orders


def user_departments(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct departments per user over lines whose product is catalogued."""
    catalogue = products.select("product_id", "department_id")
    return (lines_of_orders(orders, lines).join(catalogue, "product_id", "inner")
            .groupBy("user_id").agg(F.count_distinct("department_id").alias("depts")))


def user_speed(orders: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Speed label of every user from the mean of their known gaps."""
    return (orders.groupBy("user_id").agg(F.avg("days_since_prior_order").alias("gap"))
            .select("user_id", speed_label(F.col("gap"), cuts).alias("speed_segment")))


def user_segments(orders: DataFrame, lines: DataFrame, products: DataFrame,
                  cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Basket, diversity and speed labels for users with a basket and a catalogued line."""
    basket = user_avg_basket(orders, lines)
    depts = user_departments(orders, lines, products)
    speed = user_speed(orders, cuts)
    return (basket.join(depts, "user_id", "inner").join(speed, "user_id", "inner")
            .select("user_id",
                    basket_label(F.col("avg_products_bought"), cuts).alias("basket_segment"),
                    diversity_label(F.col("depts"), cuts).alias("diversity_segment"),
                    "speed_segment"))


def _mean_lifespan(labelled: DataFrame, label: str, orders: DataFrame, out: str) -> DataFrame:
    highest = orders.groupBy("user_id").agg(F.max("order_number").alias("highest"))
    return (labelled.join(highest, "user_id", "inner").groupBy(label)
            .agg(r4(F.sum("highest"), F.count(F.lit(1))).alias(out)))


def lifespan_by_basket_segment(orders: DataFrame, lines: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Mean highest order number per basket segment, over users with baskets."""
    labelled = user_avg_basket(orders, lines).select(
        "user_id", basket_label(F.col("avg_products_bought"), cuts).alias("basket_segment"))
    return _mean_lifespan(labelled, "basket_segment", orders, "user_avg_lifespan_orders")


def lifespan_by_diversity_segment(orders: DataFrame, lines: DataFrame, products: DataFrame,
                                  cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Mean highest order number per diversity segment, over users with a catalogued line."""
    labelled = user_departments(orders, lines, products).select(
        "user_id", diversity_label(F.col("depts"), cuts).alias("diversity_segment"))
    return _mean_lifespan(labelled, "diversity_segment", orders, "user_avg_lifespan_orders")


def lifespan_by_speed_segment(orders: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Mean highest order number per speed segment, over all users."""
    per_user = orders.groupBy("user_id").agg(F.avg("days_since_prior_order").alias("gap"),
                                             F.max("order_number").alias("highest"))
    return (per_user.groupBy(speed_label(F.col("gap"), cuts).alias("speed_segment"))
            .agg(r4(F.sum("highest"), F.count(F.lit(1))).alias("user_avg_lifespan_orders")))


def favourite_department(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """The department with most catalogued lines per user, ties to the smallest id, NULL last.

    Counting per (user, department) and then taking a grouped ``max`` over
    an ordering struct are both partial aggregates, so a user with very many
    lines never lands whole in one task.
    """
    catalogue = products.select("product_id", "department_id")
    counts = (lines_of_orders(orders, lines).join(catalogue, "product_id", "inner")
              .groupBy("user_id", "department_id").agg(F.count(F.lit(1)).alias("n")))
    dept = F.col("department_id")
    best = counts.groupBy("user_id").agg(F.max(F.struct(
        F.col("n"), dept.isNotNull().alias("known"), (-dept).alias("neg"), dept.alias("dept"))).alias("b"))
    return best.select("user_id", F.col("b.dept").alias("favourite_department"),
                       F.col("b.n").alias("purchases"))


def lifespan_by_favourite_department(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mean highest order number per favourite department, descending."""
    fav = favourite_department(orders, lines, products).select("user_id", "favourite_department")
    return (_mean_lifespan(fav, "favourite_department", orders, "average_orders")
            .orderBy(F.col("average_orders").desc(), F.col("favourite_department").asc_nulls_last()))


def user_loyalty(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user with lines: reorder ratio (4 places) and highest order number with lines."""
    return (lines_of_orders(orders, lines).groupBy("user_id")
            .agg(r4(F.sum("reordered"), F.count("product_id")).alias("ratio"),
                 F.max("order_number").alias("m")))


def loyalty_survival(orders: DataFrame, lines: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Users observed per level, for levels some high-loyalty user reached with lines."""
    reach = (user_loyalty(orders, lines).where(F.col("ratio") >= cuts.loyalty_high)
             .agg(F.max("m")).scalar())
    return (lifetable.users_by_order_number(orders).where(F.col("order_number") <= reach)
            .select(F.col("order_number").alias("order_numbers"),
                    F.col("observed").alias("total_users_active"),
                    F.lit(HIGH_LOYALTY).alias("CUSTOMER_SEGMENT"))
            .orderBy("order_numbers"))


def user_loyalty_segments(orders: DataFrame, lines: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Loyalty label of every user; users without lines are low loyalty."""
    users = orders.select("user_id").distinct()
    return (users.join(user_loyalty(orders, lines), "user_id", "left")
            .select("user_id", loyalty_label(F.col("ratio"), cuts).alias("segment")))


def segment_survival_curve(orders: DataFrame, labels: DataFrame, label: str = "segment") -> DataFrame:
    """Survival and hazard table within each label of ``labels(user_id, label)``."""
    labelled = orders.join(labels.select("user_id", label), "user_id", "inner")
    return lifetable.survival_hazard_table(labelled, by=(label,))


def loyalty_survival_curve(orders: DataFrame, lines: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Survival and hazard table within each reorder-loyalty segment."""
    return segment_survival_curve(orders, user_loyalty_segments(orders, lines, cuts), "segment")


def department_survival_curve(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Survival and hazard table within each favourite-department group."""
    fav = favourite_department(orders, lines, products).select("user_id", "favourite_department")
    return segment_survival_curve(orders, fav, "favourite_department")


def retention_by_speed_segment(orders: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Retention curve within each speed segment."""
    labelled = orders.join(user_speed(orders, cuts), "user_id", "inner")
    return lifetable.retention_curve(labelled, by=("speed_segment",))


def churn_rate_by_segment(orders: DataFrame, lines: DataFrame, products: DataFrame,
                          cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Share of churn-flagged users per combination of the three segment labels."""
    seg = user_segments(orders, lines, products, cuts)
    churn = user_master_features(orders, lines, products, cuts).select("user_id", "churned")
    return (seg.join(churn, "user_id", "inner")
            .groupBy("basket_segment", "diversity_segment", "speed_segment")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("churned").cast("long").alias("churned_users"))
            .select("basket_segment", "diversity_segment", "speed_segment", "users", "churned_users",
                    r4("churned_users", "users").alias("churn_rate")))


def clv_by_segment(orders: DataFrame, lines: DataFrame, products: DataFrame,
                   cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Users, mean and total lifetime products per combination of segment labels."""
    seg = user_segments(orders, lines, products, cuts)
    clv = user_lifetime_products(orders, lines)
    return (seg.join(clv, "user_id", "inner")
            .groupBy("basket_segment", "diversity_segment", "speed_segment")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("lifetime_products").cast("long").alias("total_lifetime_products"))
            .select("basket_segment", "diversity_segment", "speed_segment", "users",
                    r4("total_lifetime_products", "users").alias("avg_lifetime_products"),
                    "total_lifetime_products"))
