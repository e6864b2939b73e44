"""Retention, survival and hazard over order levels.

A user's *level* is an order number.  Two notions of "alive" are kept apart:

* observed at L: the user has an order numbered exactly L (retention curves);
* reached L: the user's highest order number is at least L (survival).

Survival is computed from a histogram of each user's last order number and a
descending running sum over the levels, instead of joining every user to every
level.  The only unpartitioned windows run over these histograms, whose size
is the number of distinct levels, never over users or orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.ratios import r4, r4_percent_text


def users_by_order_number(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct users with an order at each order number (``observed``)."""
    return (orders.groupBy(*by, "order_number")
            .agg(F.count_distinct("user_id").alias("observed")))


def user_last_orders(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each user's highest order number (their last level)."""
    return orders.groupBy(*by, "user_id").agg(F.max("order_number").alias("last_level"))


def life_table(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per level (and group): observed, ended, alive and total users.

    ``ended`` counts users whose last level is L; ``alive`` those whose last
    level is at least L, a running sum of ``ended`` from the top level down;
    ``total`` is every user of the group.  Levels are the order numbers that
    occur in the group.
    """
    observed = (users_by_order_number(orders, by)
                .select(*by, "order_number", "observed", F.lit(0).cast("long").alias("ended")))
    ended = (user_last_orders(orders, by).groupBy(*by, F.col("last_level").alias("order_number"))
             .agg(F.count(F.lit(1)).alias("ended"))
             .select(*by, "order_number", F.lit(0).cast("long").alias("observed"), "ended"))
    # A union of the two histograms, not a join, so a NULL group is matched too.
    table = (observed.unionByName(ended).groupBy(*by, "order_number")
             .agg(F.sum("observed").alias("observed"), F.sum("ended").alias("ended")))
    down = (Window.partitionBy(*by).orderBy(F.col("order_number").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everyone = Window.partitionBy(*by)
    return table.select(
        *by, "order_number", "observed", F.col("ended").cast("long").alias("ended"),
        F.sum("ended").over(down).cast("long").alias("alive"),
        F.sum("ended").over(everyone).cast("long").alias("total"),
    )


def survival_hazard_table(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per level: users alive, users ending there, survival and hazard rates."""
    t = life_table(orders, by)
    return t.select(
        *by, F.col("order_number").alias("order_level"),
        F.col("alive").alias("users_alive"), F.col("ended").alias("churned_users"),
        r4("alive", "total").alias("survival_rate"),
        r4("ended", "alive").alias("hazard_rate"),
    ).orderBy(*by, "order_level")


def survival_rate(orders: DataFrame) -> DataFrame:
    """Share of all users whose last level reaches each level."""
    t = life_table(orders)
    return (t.select(F.col("order_number").alias("order_numbers"),
                     r4("alive", "total").alias("survival_rate"))
            .orderBy("order_numbers"))


def survival_series(orders: DataFrame) -> DataFrame:
    """Users whose last level reaches each level, for charting."""
    t = life_table(orders)
    return t.select(F.col("order_number").alias("order_level"), F.col("alive").alias("users_alive"))


def survival_table(orders: DataFrame) -> DataFrame:
    """Users observed at exactly each level."""
    return (users_by_order_number(orders)
            .select(F.col("order_number").alias("order_numbers"),
                    F.col("observed").alias("total_users_active"))
            .orderBy("order_numbers"))


def hazard_percent(orders: DataFrame) -> DataFrame:
    """Users ending at a level as a percentage of users observed there, as text."""
    t = life_table(orders)
    return (t.where(F.col("ended") > 0)
            .select(F.col("order_number").alias("churn_orders"),
                    F.col("observed").alias("total_users_active"),
                    r4_percent_text("ended", "observed").alias("hazard_rate"))
            .orderBy("churn_orders"))


def retention_curve(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Users observed at each order number and their share of first-order users."""
    obs = users_by_order_number(orders, by)
    first = F.max(F.when(F.col("order_number") == 1, F.col("observed"))).over(Window.partitionBy(*by))
    return (obs.select(*by, "order_number", F.col("observed").alias("retained_users"),
                       r4("observed", first).alias("retention_rate"))
            .orderBy(*by, "order_number"))


def users_by_order_number_report(orders: DataFrame) -> DataFrame:
    """Distinct users at each order number, ascending."""
    return (users_by_order_number(orders)
            .select("order_number", F.col("observed").alias("user_with_this_order"))
            .orderBy("order_number"))


def retention_series(orders: DataFrame) -> DataFrame:
    """Distinct users at each order number under chart column names."""
    return (users_by_order_number(orders)
            .select("order_number", F.col("observed").alias("users"))
            .orderBy("order_number"))


def user_max_orders(orders: DataFrame) -> DataFrame:
    """Each user's highest order number."""
    return user_last_orders(orders).withColumnRenamed("last_level", "maximum_orders")


def lifespan_distribution(orders: DataFrame) -> DataFrame:
    """Users per highest order number."""
    return (user_last_orders(orders).groupBy(F.col("last_level").alias("maximum_orders"))
            .agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy("maximum_orders"))


def lifecycle_funnel(orders: DataFrame) -> DataFrame:
    """Orders in stages Order 1, Order 2, Order 3 and Order 4+ (orders, not users)."""
    n = F.col("order_number")
    stage = (F.when(n == 1, "Order 1").when(n == 2, "Order 2").when(n == 3, "Order 3")
             .otherwise("Order 4+"))
    return (orders.groupBy(stage.alias("lifecycle_stage"))
            .agg(F.count(F.lit(1)).alias("users"), F.min("order_number").alias("_first"))
            .orderBy("_first", "lifecycle_stage").drop("_first"))


def retention_report(orders: DataFrame) -> DataFrame:
    """Retention, survival and hazard side by side, one row per level."""
    t = life_table(orders)
    first = F.max(F.when(F.col("order_number") == 1, F.col("observed"))).over(Window.partitionBy())
    return (t.select(
        F.col("order_number").alias("order_level"),
        F.col("observed").alias("users_observed"),
        r4("observed", first).alias("retention_rate"),
        F.col("alive").alias("users_alive"), F.col("ended").alias("churned_users"),
        r4("alive", "total").alias("survival_rate"),
        r4("ended", "alive").alias("hazard_rate"),
    ).orderBy("order_level"))
