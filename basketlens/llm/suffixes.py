"""Order the places of texts by the bytes that follow, and merge such orders.

A shard is a text whose end is joined to its start.  Its Burrows-Wheeler transform
lists the two bytes before each place, with the places in the order of what follows.
Two transforms are merged without sorting the texts again.  The interleave says, for
each place of the merged order, which shard it comes from.  It is right for no bytes
at first; each pass deals it out by the bytes before and so makes it right for two more.
Strings that repeat are then neighbours with a long common prefix.
"""

from __future__ import annotations

import numpy as np


def byte_pairs(text: np.ndarray) -> np.ndarray:
    """Each byte with the next one as one number that sorts as they do."""
    return text.astype(np.uint16) << 8 | np.roll(text, -1)


def transform(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a shard in the order of the next ``length`` bytes (an even number), and the bytes before each."""
    pairs = np.roll(byte_pairs(text), 2)
    order = np.arange(len(text), dtype=np.int32)
    for _ in range(length // 2):
        order = order[np.argsort(pairs[order], kind="stable")] - 2
        order[order < 0] += len(text)
    return order, pairs[order]


def merge(before: list[np.ndarray], length: int) -> np.ndarray:
    """Merge the transforms of up to 256 shards: indexes into the joined shard orders, in the merged order."""
    symbols = np.concatenate(before)
    interleave = np.repeat(np.arange(len(before), dtype=np.uint8), [len(b) for b in before])
    merged = np.empty_like(symbols)
    for _ in range(length // 2):
        merged[np.argsort(interleave, kind="stable")] = symbols
        interleave = interleave[np.argsort(merged, kind="stable")]
    entries = np.empty(len(symbols), np.int32)
    entries[np.argsort(interleave, kind="stable")] = np.arange(len(symbols), dtype=np.int32)
    return entries


def sort_places(text: np.ndarray, sizes: np.ndarray, length: int, shard_bytes: int = 1 << 18) -> np.ndarray:
    """All places of joined texts of the given sizes in the order of their next ``length`` bytes.

    Where fewer bytes of a text follow, a place is compared by bytes of other texts too.
    """
    ends = np.cumsum(sizes)
    shard_bytes = max(shard_bytes, len(text) // 250)
    cuts = np.unique([0, *ends[np.searchsorted(ends, np.arange(shard_bytes, len(text), shard_bytes))], len(text)])
    orders, before = zip(*(transform(text[start:end], length) for start, end in zip(cuts, cuts[1:])))
    return np.concatenate([order + start for order, start in zip(orders, cuts)])[merge(list(before), length)]


def repeated_intervals(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Number the intervals of ``places``, which are in order: neighbours with ``length`` bytes in common share one."""
    parted = np.zeros(len(places), bool)
    for start in range(0, length, 8):
        # The last word overlaps the one before if the length is no multiple of eight.
        start = min(start, length - 8)
        words = np.ndarray(len(text) - 7 - start, np.uint64, text.data, start, (1,))[places]
        parted[1:] |= words[1:] != words[:-1]
    return np.cumsum(parted)
