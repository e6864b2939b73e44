"""Exact four-place ratios.

Counts are divided with integer arithmetic so that rounding is exactly
"half up at the fourth decimal", the same on every engine:
``r4(n, d) = floor((20000 n + d) / (2 d)) / 10000`` for non-negative n and d,
and NULL when d is 0.  Rounding a double quotient instead can land on the
wrong side of a tie (57/800 is a famous case).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _r4_units(n, d) -> Column:
    """n/d in units of 1/10000, rounded half up; NULL when d is 0 or NULL."""
    n, d = _as_col(n).cast("long"), _as_col(d).cast("long")
    return F.when(d != 0, F.floor((n * 20000 + d) / (d * 2)).cast("long"))


def r4(n, d) -> Column:
    """n/d rounded half up to four decimals as a double; NULL when d is 0."""
    return (_r4_units(n, d) / F.lit(10000.0)).cast("double")


def r4_percent_text(n, d) -> Column:
    """100 * r4(n, d) written with two decimals and a percent sign, e.g. '25.00%'."""
    units = _r4_units(n, d)
    return F.format_string("%d.%02d%%", F.floor(units / 100).cast("long"), units % 100)
