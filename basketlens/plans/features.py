"""Feature-table jobs: full rebuild and incremental refresh after uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.labels import DEFAULT_CUTS, Cuts, basket_label, diversity_label, loyalty_label, speed_label
from basketlens.operators.conform import clean_orders, conform_orders
from basketlens.operators.features import MASTER_COLUMNS, avg_order_hour, user_master_features, user_master_frame
from basketlens.operators.segments import favourite_department
from basketlens.plans.uploads import UploadApplier
from basketlens.session import stored
from basketlens.sources.warehouse import Warehouse

# Feature tables are stored in this many hash buckets of user_id, so an
# incremental refresh rewrites only the buckets holding changed users.
FEATURE_BUCKETS = 64


def user_bucket(user_id: Column, buckets: int = FEATURE_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(buckets)).cast("int")


def user_features(orders: DataFrame, lines: DataFrame, products: DataFrame,
                  cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Master features, mean hour, the four segment labels and the favourite department."""
    m = user_master_frame(orders, lines, products, cuts)
    in_segments = F.col("total_order_check").isNotNull() & (F.col("matched_products") > 0)
    fav = favourite_department(orders, lines, products)
    return (m.join(fav, "user_id", "left").select(
        *MASTER_COLUMNS,
        avg_order_hour(m).alias("avg_order_hour"),
        F.when(in_segments, basket_label(F.col("avg_basket_size"), cuts)).alias("basket_segment"),
        F.when(in_segments, diversity_label(F.col("unique_department"), cuts)).alias("diversity_segment"),
        F.when(in_segments, speed_label(F.col("mean_known_gap"), cuts)).alias("speed_segment"),
        loyalty_label(F.col("reorder_ratio"), cuts).alias("loyalty_segment"),
        "favourite_department", "purchases"))


def build_user_features(warehouse: Warehouse, orders_raw: DataFrame, lines: DataFrame,
                        products: DataFrame, cuts: Cuts = DEFAULT_CUTS) -> DataFrame:
    """Rebuild the feature table as a whole and report orders rejected for a missing key."""
    orders = stored(clean_orders(orders_raw), "clean_orders")
    warehouse.write("orders_rejected", conform_orders(orders_raw).rejected)
    return warehouse.write("user_features", user_features(orders, lines, products, cuts))


def _differs(left: str, right: str, columns: list[str]) -> Column:
    """True when any column differs between the aliased sides, NULLs compared as values."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return ~same


def refresh_features_incremental(warehouse: Warehouse, base_orders_raw: DataFrame, base_lines: DataFrame,
                                 products: DataFrame, uploads: DataFrame) -> DataFrame:
    """Apply uploads, then upsert the feature rows of users whose orders or lines changed.

    Only users of newly inserted orders are recomputed (their orders and lines
    are selected with semi-joins), compared with their stored rows, and
    merged back by rewriting only the buckets that hold them.  Returns the
    changed or new rows.
    """
    applier = UploadApplier(warehouse, base_orders_raw, base_lines)
    features = warehouse.read("user_master_features")
    if features is None:
        before = user_master_features(applier.base_orders, base_lines, products)
        before = stored(before.withColumn("bucket", user_bucket(F.col("user_id"))), "first_features")
        warehouse.replace_parts("user_master_features", before, "bucket")
        features = warehouse.read("user_master_features") or before
    applier.apply(uploads)
    orders_after, lines_after = applier.orders(), applier.lines()
    # Changed users are few, so Spark sends them to the scans of the orders, lines and features.
    touched = applier.inserted_orders().select("user_id").distinct()
    t_orders = stored(orders_after.join(touched, "user_id", "left_semi"), "touched_orders")
    t_lines = lines_after.join(t_orders.select("order_id"), "order_id", "left_semi")
    after = user_master_features(t_orders, t_lines, products)
    before = features.select(*MASTER_COLUMNS).join(touched, "user_id", "left_semi")
    changed = (after.alias("a").join(before.alias("b"), F.col("a.user_id") == F.col("b.user_id"), "left")
               .where(F.col("b.user_id").isNull() | _differs("b", "a", MASTER_COLUMNS[1:]))
               .select("a.*"))
    changed = stored(changed.withColumn("bucket", user_bucket(F.col("user_id"))), "feature_changes")
    # The bucket is the table's partition column, so only the buckets of changed users are read.
    kept = (features.join(changed.select("bucket").distinct(), "bucket", "left_semi")
            .join(changed.select("user_id"), "user_id", "left_anti"))
    merged = stored(kept.select(*changed.columns).unionByName(changed), "merged_features")
    warehouse.replace_parts("user_master_features", merged, "bucket")
    return changed.drop("bucket")
