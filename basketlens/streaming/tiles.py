"""Live dashboard tiles over the orders feed and the order lines.

Each tile rests on a grouping that Structured Streaming keeps as keyed state: the
first arrival of each order, the size of each basket, the lines of each product.
After every micro-batch, the groups that it touched are written as one part of a
Parquet table, named after the batch, so a batch that is repeated after a stop
replaces its part.  The tile is a query over that table; of each group the latest
value counts.  The stream's checkpoint holds the state and the files already read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import lifetable, sequences
from basketlens.operators.conform import dedupe_orders
from basketlens.sources.schemas import ORDER_LINES, ORDERS_FEED
from basketlens.sources.warehouse import Warehouse


def read_stream(spark: SparkSession, table: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a Parquet table, stored as one file or as a folder of part files.

    Fails if there is no such table.  A file source takes a single file only by a
    pattern, so the last letter of the path becomes one that matches itself.
    """
    table = table.rstrip("/")
    spark.read.schema(schema).parquet(table)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every available file in micro-batches, then stop.

    Of a grouped stream, the handler gets the groups that the batch touched.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .outputMode("update").trigger(availableNow=True).start())
    query.awaitTermination()


def keep_groups(grouped: DataFrame, key: str, name: str, state_root: str) -> DataFrame:
    """Bring a grouped stream up to date and return the latest row of each group."""
    tables = Warehouse(grouped.sparkSession, state_root)

    def write(batch: DataFrame, epoch: int) -> None:
        tables.write(f"{name}/epoch={epoch}", batch)

    run_until_caught_up(grouped, write, f"{state_root}/_checkpoint_{name}")
    values = F.struct(*[c for c in grouped.columns if c != key])
    return tables.read(name).groupBy(key).agg(F.max_by(values, "epoch").alias("latest")).select(key, "latest.*")


def first_arrivals(spark: SparkSession, table: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """The first arrival of each order in the feed, as far as it has come; orders without a user or number are left out."""
    first = dedupe_orders(read_stream(spark, table, ORDERS_FEED, files_per_batch))
    return keep_groups(first, "order_id", "first_arrivals", state_root).where("user_id is not null and order_number is not null")


def orders_by_hour(spark: SparkSession, table: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Orders per hour of day."""
    return sequences.orders_by_hour(first_arrivals(spark, table, state_root, files_per_batch))


def retention_counts(spark: SparkSession, table: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Users at each order number."""
    return lifetable.users_by_order_number_report(first_arrivals(spark, table, state_root, files_per_batch))


def basket_sizes(spark: SparkSession, table: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Product lines per order."""
    lines = read_stream(spark, table, ORDER_LINES, files_per_batch)
    return keep_groups(lines.groupBy("order_id").agg(F.count("product_id").alias("basket_size")), "order_id", "basket_sizes", state_root)


def top_products(spark: SparkSession, table: str, products: DataFrame, state_root: str, files_per_batch: int | None = None,
                 k: int = 20) -> DataFrame:
    """The k products with the most lines, with their catalogue names."""
    lines = read_stream(spark, table, ORDER_LINES, files_per_batch).where("product_id is not null")
    counts = keep_groups(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")), "product_id", "product_counts", state_root)
    top = counts.orderBy(F.col("lines").desc(), "product_id").limit(k)
    return (top.join(products.select("product_id", "product_name"), "product_id", "left")
            .select(F.row_number().over(Window.orderBy(F.col("lines").desc(), "product_id"))
                    .cast("int").alias("rank"), "product_id", "product_name", "lines"))
