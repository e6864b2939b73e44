"""Compare a Spark result with an embedded SQL engine's result over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("user_orders", "order_products_prior", "products", "aisles", "departments", "upload_lines")


def sql_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    names, expected = sql_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
