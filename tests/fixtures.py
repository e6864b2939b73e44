"""A small hand-made grocery data set (four users) written as stored tables.

User 1 has a reorder ratio of exactly 0.6 and a mean gap of 7 and their last
order has no lines; user 2 has a 30-day gap and ties for favourite
department; user 3 has one order and no lines; user 4 skips order number 2.
All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from basketlens.sources.schemas import AISLES, DEPARTMENTS, ORDER_LINES, ORDERS_FEED, PRODUCTS

T0 = dt.datetime(2026, 1, 1)


def _ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


ORDERS = [
    (11, 1, "prior", 1, 0, 8, None), (12, 1, "prior", 2, 0, 9, 7.0), (13, 1, "prior", 3, 0, 9, 7.0),
    (14, 1, "prior", 4, 0, 10, 7.0), (15, 1, "train", 5, 0, 10, 7.0),
    (21, 2, "prior", 1, 1, 14, None), (22, 2, "prior", 2, 3, 14, 30.0),
    (31, 3, "test", 1, 6, 23, None),
    (41, 4, "prior", 1, 2, 9, None), (43, 4, "prior", 3, 2, 0, 14.0),
]

LINES = [
    (11, 100, 1, 0), (11, 200, 2, 0), (12, 100, 1, 1), (13, 100, 1, 1), (14, 200, 1, 1),
    (21, 100, 1, 0), (21, 200, 2, 0), (22, 100, 1, 1), (22, 200, 2, 1), (22, 300, 3, 0),
    (41, 300, 1, 0), (43, 101, 1, 0), (43, 200, 2, 0), (43, 300, 3, 1),
]

PRODUCT_ROWS = [(100, "Apple", 10, 1), (101, "Kale, Curly", 11, 1), (200, "Milk", 20, 2),
                (300, 'Chips 9" Bag', 30, 3)]
AISLE_ROWS = [(10, "fruit"), (11, "vegetables"), (20, "milk"), (30, "chips")]
DEPARTMENT_ROWS = [(1, "produce"), (2, "dairy"), (3, "snacks")]


def write_tables(spark, folder: str, orders=None, lines=None, products=None) -> str:
    """Write the fixture (or the given replacements) as ``<folder>/<table>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    rows = [(*r, _ts(i)) for i, r in enumerate(orders if orders is not None else ORDERS)]
    tables = {
        "user_orders": (rows, ORDERS_FEED),
        "order_products_prior": (lines if lines is not None else LINES, ORDER_LINES),
        "products": (products if products is not None else PRODUCT_ROWS, PRODUCTS),
        "aisles": (AISLE_ROWS, AISLES),
        "departments": (DEPARTMENT_ROWS, DEPARTMENTS),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
