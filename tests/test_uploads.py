"""Parsing uploaded CSV text, strict loads, merges and exactly-once application."""

from __future__ import annotations

import math
import os

import pytest
from basketlens.operators.conform import clean_orders
from basketlens.operators.features import MASTER_COLUMNS, user_master_features
from basketlens.plans import features as feature_jobs
from basketlens.plans import uploads as upload_jobs
from basketlens.sources.schemas import UPLOAD_LINES
from basketlens.sources.warehouse import Warehouse
from tests import fixtures as fx

# Made-up upload files: quoting, CRLF endings, a bad number, extra and missing
# fields, an empty record and a repeated record.
ORDERS_TEXT = [
    "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\r",
    '"900","4","prior","4","2","11","5.0"\r',
    "901,2,Prior ,3,x,12,\r",
    "902,5,prior,1,1,9,,extra\r",
    "903,6\r",
    "\r",
    "11,1,prior,1,0,23,\r",
    '"900","4","prior","4","2","11","5.0"\r',
    "abc,7,prior,1,0,1,\r",
]
LINES_TEXT = ["order_id,product_id,add_to_cart_order,reordered", "900,100,1,1", "900,300,2,0",
              "901,200,1,", "11,100,9,0", "999,100,1,0"]
PRODUCTS_TEXT = ["product_id,product_name,aisle_id,department_id", '1,"Chips 9"" Bag, Salted",30,3',
                 '2,"",10,1', '3," Spaced ",,2']


def upload_frame(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, UPLOAD_LINES)


def _base(spark, folder):
    fx.write_tables(spark, folder)
    return (spark.read.parquet(os.path.join(folder, "user_orders.parquet")),
            spark.read.parquet(os.path.join(folder, "order_products_prior.parquet")))


def test_merge_inserts_only_new_keys(spark, scratch_dir):
    orders, _ = _base(spark, os.path.join(scratch_dir, "t"))
    up = upload_frame(spark, {"batch-0001/orders.csv": ORDERS_TEXT})
    merged = upload_jobs.merge_order_upload(orders, up)
    got = {r["order_id"]: r for r in merged.orders.collect()}
    assert got[11]["source"] == "table" and got[11]["order_hour_of_day"] == 8
    assert {k for k, r in got.items() if r["source"] == "upload"} == {900, 901, 902}
    again = upload_jobs.merge_order_upload(merged.orders, up).orders
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.orders.collect()))


def test_apply_upload_batch_exactly_once(spark, scratch_dir):
    orders, lines = _base(spark, os.path.join(scratch_dir, "t"))
    up = upload_frame(spark, {"batch-0001/orders.csv": ORDERS_TEXT,
                              "batch-0001/order_products__prior.csv": LINES_TEXT,
                              "batch-0002/orders.csv": ["h", "904,4,prior,5,1,1,2.0", "900,4,prior,9,1,1,2.0",
                                                        "903,6,prior,2,1,1,2.0"],
                              "batch-0002/order_products__prior.csv": ["h", "904,101,1,0"]})
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first = {r["table_name"]: tuple(r)[1:] for r in upload_jobs.apply_upload_batch(wh, orders, lines, up).collect()}
    # 903 was first uploaded without an order number, so its later copy is skipped too.
    assert first["user_orders"] == (10, 4, 7, 14)
    assert first["order_products_prior"] == (14, 4, 0, 18)
    again = {r["table_name"]: tuple(r)[1:] for r in upload_jobs.apply_upload_batch(wh, orders, lines, up).collect()}
    assert again == first
    applier = upload_jobs.UploadApplier(wh, orders, lines)
    assert applier.orders().count() == 14 and applier.lines().count() == 18


def test_files_in_any_order_lose_no_lines(spark, scratch_dir):
    """Made-up files applied one by one, lines before their orders, equal all files at once."""
    orders, lines = _base(spark, os.path.join(scratch_dir, "t"))
    files = {"batch-0001/order_products__prior.csv": LINES_TEXT, "batch-0001/orders.csv": ORDERS_TEXT}
    at_once = upload_jobs.UploadApplier(Warehouse(spark, os.path.join(scratch_dir, "once")), orders, lines)
    at_once.apply(upload_frame(spark, files))
    for name in files:
        # A new applier for each file, as after a restart.
        one_by_one = upload_jobs.UploadApplier(Warehouse(spark, os.path.join(scratch_dir, "each")), orders, lines)
        assert one_by_one.apply(upload_frame(spark, {name: files[name]})) == [name]
        assert one_by_one.apply(upload_frame(spark, {name: files[name]})) == []
    assert at_once.lines().count() > lines.count()
    for table in ("orders", "lines", "quarantine"):
        expected, got = (sorted(map(tuple, getattr(a, table)().collect()), key=str) for a in (at_once, one_by_one))
        assert expected and got == expected


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _same_row(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def test_incremental_refresh_equals_full_rebuild(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "t")
    orders, lines = _base(spark, folder)
    products = spark.read.parquet(os.path.join(folder, "products.parquet"))
    up = upload_frame(spark, {"batch-0001/orders.csv": ORDERS_TEXT,
                              "batch-0001/order_products__prior.csv": LINES_TEXT,
                              "batch-0002/orders.csv": ["h", "904,4,prior,5,1,1,2.0", "905,77,prior,1,3,7,"],
                              "batch-0002/order_products__prior.csv": ["h", "904,101,1,0", "905,100,1,0"]})
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))

    def rows(df):
        return {r["user_id"]: tuple(r[c] for c in MASTER_COLUMNS) for r in df.collect()}

    before = rows(user_master_features(clean_orders(orders), lines, products))
    changed = rows(feature_jobs.refresh_features_incremental(wh, orders, lines, products, up))
    applier = upload_jobs.UploadApplier(wh, orders, lines)
    full = rows(user_master_features(applier.orders(), applier.lines(), products))
    stored = rows(wh.read("user_master_features"))
    # The merged table equals a rebuild over the orders and lines after the uploads.
    assert stored.keys() == full.keys()
    assert all(_same_row(stored[u], full[u]) for u in full)
    # Exactly the users whose rows differ from before (or are new) are reported.
    expected = {u for u in full if u not in before or not _same_row(before[u], full[u])}
    assert set(changed) == expected and {77, 4} <= expected
    assert all(_same_row(changed[u], full[u]) for u in changed)
    # A rerun applies no batch again and reports no change.
    assert feature_jobs.refresh_features_incremental(wh, orders, lines, products, up).count() == 0


def test_a_stopped_run_is_repeated_whole(spark, scratch_dir):
    """A run that wrote some parts but not its last one leaves nothing behind once it is repeated."""
    orders, lines = _base(spark, os.path.join(scratch_dir, "t"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    left = spark.createDataFrame([(999, 1, 1, 0)], lines.schema)
    wh.write("inserted_lines/run=1", left)
    applier = upload_jobs.UploadApplier(wh, orders, lines)
    assert applier.lines().count() == lines.count()
    applier.apply(upload_frame(spark, {"batch-0001/orders.csv": ORDERS_TEXT}))
    assert applier.lines().count() == lines.count() and applier.orders().count() == 13
