"""From raw uploads to the headline findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators import affinity, features, lifetable, segments
from basketlens.operators.profiles import order_basket_sizes
from basketlens.plans.uploads import UploadApplier
from basketlens.session import stored
from basketlens.sources.warehouse import Warehouse


def top_tenth_share(values: DataFrame, column: str) -> Column:
    """The share of a column's sum that the highest tenth of the rows holds, as a value of one row.

    The rows are counted per value, and whole groups are taken from the top; the last
    one may count in part.  So nothing but one row per different value is put in order.
    """
    groups = values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = groups.agg(F.sort_array(F.collect_list(F.struct("value", "n")), asc=False).alias("groups"), F.sum("n").alias("rows"),
                        F.sum(F.col("value") * F.col("n")).alias("total"))
    start = F.struct(F.ceil(F.col("rows") / 10).cast("long").alias("left"), F.lit(0).cast("long").alias("held"))

    def take(state: Column, group: Column) -> Column:
        taken = F.least(state["left"], group["n"])
        return F.struct((state["left"] - taken).alias("left"), (state["held"] + taken * group["value"]).alias("held"))

    held = F.aggregate("groups", start, take)["held"]
    return ranked.select(F.try_divide(held, F.col("total"))).scalar()


def insights(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per finding on churn, basket sizes, customer value, ordering time and pairs; NULL where nothing qualifies."""
    survival = lifetable.survival_hazard_table(orders)
    hours = orders.where("order_hour_of_day is not null").groupBy("order_hour_of_day").agg(F.count(F.lit(1)).alias("orders"))
    lifespans = segments.lifespan_by_basket_segment(orders, lines)

    def one(df: DataFrame, value: Column) -> Column:
        return df.agg(value).scalar()

    def first(key: str, order: str) -> Column:
        """The key with the highest value of ``order``, ties to the lower key."""
        return F.min(F.struct(-F.col(order), key))[key]

    found = {
        "first_order_hazard": one(survival.where("order_level = 1"), F.max("hazard_rate")),
        "biggest_drop_level": one(survival, first("order_level", "churned_users")),
        "orders_with_5_to_15_products": one(order_basket_sizes(lines), F.avg(F.col("basket_size").between(5, 15).cast("int"))),
        "top_tenth_product_share": top_tenth_share(features.user_lifetime_products(orders, lines), "lifetime_products"),
        "peak_hour": one(hours, first("order_hour_of_day", "orders")),
        **{f"lifespan_{size}_basket": one(lifespans.where(F.col("basket_segment") == f"{size.upper()} BASKET SIZE"), F.max("user_avg_lifespan_orders"))
           for size in ("high", "medium", "low")},
        "top_pair_orders": one(affinity.product_pairs(lines), F.max("pair_orders")),
    }
    row = lines.sparkSession.range(1)
    return row.select(F.explode(F.array(*[F.struct(F.lit(name).alias("insight"), value.cast("double").alias("value"))
                                          for name, value in found.items()])).alias("row")).select("row.*")


def build_insights_report(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Apply all uploads exactly once, then write the findings over the orders and lines that result."""
    applier = UploadApplier(warehouse, orders_raw, lines)
    applier.apply(uploads)
    return warehouse.write("insights", insights(stored(applier.orders(), "current_orders"), stored(applier.lines(), "current_lines")))
