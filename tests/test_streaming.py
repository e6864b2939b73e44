"""Live tiles and continuous ingest: multi-batch arrival, restarts, no double counts."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens import queries as Q
from basketlens.sources.tables import Tables
from basketlens.streaming import tiles
from tests.conftest import data_dir


def _split_feed(spark, table, order_col: str, parts: int, folder: str) -> list[str]:
    """Write ``table`` as ``parts`` files in stored order, one subfolder per file."""
    ranked = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(src: str, dst: str) -> None:
    """Make the staged files of ``src`` arrive in the live folder ``dst``."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(src, name), os.path.join(dst, f"{os.path.basename(src)}-{name}"))


def test_feed_tiles_survive_restart(spark, scratch_dir):
    folder = data_dir("odd")
    feed = Tables(spark, folder).user_orders
    staged = _split_feed(spark, feed, "loaded_at", 4, os.path.join(scratch_dir, "staged"))
    live = os.path.join(scratch_dir, "live")
    state = os.path.join(scratch_dir, "state")
    for path in staged[:2]:
        _arrive(path, live)
    for tile in (tiles.orders_by_hour, tiles.retention_counts):
        tile(spark, live, os.path.join(state, tile.__name__), files_per_batch=1)
    for path in staged[2:]:
        _arrive(path, live)
    for tile, query in ((tiles.orders_by_hour, Q.orders_by_hour), (tiles.retention_counts, Q.users_by_order_number)):
        for _ in range(2):
            got = tile(spark, live, os.path.join(state, tile.__name__), files_per_batch=1)
            assert [tuple(r) for r in got.collect()] == [tuple(r) for r in query(spark, folder).collect()]


def test_the_earliest_copy_counts_whenever_it_arrives(spark, scratch_dir):
    """Made-up copies of one order: the one that was loaded first comes in a later file."""
    for day, hour in ((2, 9), (1, 7), (3, 11)):
        spark.sql(f"select 1L order_id, 5L user_id, 'prior' eval_set, 1 order_number, 0 order_dow, {hour} order_hour_of_day, "
                  f"cast(null as double) days_since_prior_order, timestamp_ntz'2024-01-0{day}' loaded_at").coalesce(1).write.mode(
                      "append").parquet(os.path.join(scratch_dir, "feed"))
        got = tiles.orders_by_hour(spark, os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")).collect()
        assert [tuple(r) for r in got] == [(9 if day == 2 else 7, 1)]


def test_line_tiles_survive_restart(spark, scratch_dir):
    folder = data_dir("odd")
    lines = Tables(spark, folder).order_products_prior.withColumn("_i", F.monotonically_increasing_id())
    staged = _split_feed(spark, lines, "_i", 3, os.path.join(scratch_dir, "staged"))
    live = os.path.join(scratch_dir, "live")
    state = os.path.join(scratch_dir, "state")
    _arrive(staged[0], live)
    products = Tables(spark, folder).products
    tiles.basket_sizes(spark, live, state, files_per_batch=1)
    tiles.top_products(spark, live, products, state, files_per_batch=1)
    for path in staged[1:]:
        _arrive(path, live)
    got = dict(map(tuple, tiles.basket_sizes(spark, live, state, files_per_batch=1).collect()))
    assert got == dict(map(tuple, Q.order_basket_sizes(spark, folder).collect()))
    top = [(r["product_id"], r["lines"]) for r in tiles.top_products(spark, live, products, state, files_per_batch=1).collect()]
    counts = Counter(r[0] for r in Tables(spark, folder).order_products_prior.select("product_id").collect() if r[0] is not None)
    assert top == sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:20]


def test_stream_upload_ingest_matches_batch_apply(spark):
    folder = data_dir("sf0.01")
    streamed = {r["table_name"]: tuple(r) for r in Q.stream_upload_ingest(spark, folder).collect()}
    batch = {r["table_name"]: tuple(r) for r in Q.apply_upload_batch(spark, folder).collect()}
    assert streamed == batch


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    """A table is one file or a folder of part files; the tiles are the same."""
    source = data_dir("odd")
    for name in ("user_orders", "order_products_prior", "upload_lines", "products"):
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        parts = table.orderBy("loaded_at") if name == "user_orders" else table.repartition(3)
        parts.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    for stream in (Q.stream_orders_by_hour, Q.stream_retention_counts, Q.stream_basket_sizes, Q.stream_top_products,
                   Q.stream_upload_ingest):
        expected = sorted(map(tuple, stream(spark, source).collect()), key=str)
        assert expected and sorted(map(tuple, stream(spark, scratch_dir).collect()), key=str) == expected


def test_a_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        Q.stream_orders_by_hour(spark, scratch_dir)
