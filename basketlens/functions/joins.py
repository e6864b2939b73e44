"""Lookups of a small table's keys in a much larger one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rows_not_in(small: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``small`` whose keys do not occur in the much larger ``history``.

    A plain anti-join would shuffle the whole history by key.  Instead the
    history is first reduced to the keys ``small`` carries by a semi-join, for
    which Spark sends the keys of ``small`` to the history's tasks as long as they
    are few, and only that remainder is anti-joined with ``small``.  Rows of
    ``small`` with a NULL key never match, as in an anti-join.
    """
    seen = history.select(*keys).join(small.select(*keys), keys, "left_semi")
    return small.join(seen, keys, "left_anti")
