"""Summaries of the links found among the rows of one tile comparison."""

from __future__ import annotations

import numpy as np


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that the links ``a[k]``-``b[k]`` lead to.

    Linking each row to that one keeps the groups and needs one link per row.
    """
    first = np.arange(size)
    while True:
        lower = first.copy()
        np.minimum.at(lower, a, first[b])
        np.minimum.at(lower, b, first[a])
        lower = lower[lower]
        if np.array_equal(lower, first):
            return first
        first = lower
