"""Repeated fixed-length strings by suffix sorting in blocks, with a difference cover for long ties.

The positions p with p mod 13 in {0, 1, 3, 9} are a difference cover: for any two
positions there is a shift below 13 that takes both into it. These sample suffixes are
ranked first, by doubling. The other suffixes are then sorted one bucket at a time by
their first and last few bytes only, and ties are resolved by the ranks of the sample
suffixes at the shift that the tied ones have in common. Memory is thus that of the
ranks and one bucket, however long the common strings are.
"""

from __future__ import annotations

import numpy as np

LENGTH = 200
_PERIOD, _COVER = 13, (0, 1, 3, 9)
_RANKED = 182  # bytes that the ranks compare; with any shift and the outer bytes this makes LENGTH
_BUCKET = 1 << 18


def _names(*keys: np.ndarray) -> np.ndarray:
    """Ranks of rows by several keys: equal rows have equal ranks."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        sorted_key = key[order]
        new[1:] |= sorted_key[1:] != sorted_key[:-1]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(new)
    return ranks


def _shared(names: np.ndarray) -> np.ndarray:
    return np.bincount(names, minlength=1)[names] > 1


def _sample_ranks(words: np.ndarray) -> np.ndarray:
    """At cover positions: the rank of the next 182 bytes."""
    n = len(words)
    at = np.flatnonzero(np.isin(np.arange(n) % _PERIOD, _COVER))
    ranks = np.zeros(n + _RANKED, np.int32)
    ranks[at] = _names(words[at], words[np.minimum(at + 5, n - 1)])
    for further in (13, 26, 52, 78):  # to 26, 52, 104 and 182 bytes
        ranks[at] = _names(ranks[at], ranks[at + further])
    return ranks


def repeated(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Whether the 200 bytes at each start are also at another of the starts. All must lie within the text."""
    if len(starts) < 2:
        return np.zeros(len(starts), bool)
    data = np.frombuffer(text + bytes(8), np.uint8)
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | data[i : i + len(text)]
    ranks, found = _sample_ranks(words), np.zeros(len(starts), bool)
    in_cover = np.isin(np.arange(_PERIOD), _COVER)
    by_start = np.argsort(words[starts], kind="stable")
    first = words[starts][by_start]
    low = 0
    while low < len(starts):
        # A bucket holds all suffixes with the same first word.
        high = int(np.searchsorted(first, first[min(low + _BUCKET, len(first)) - 1], "right"))
        rows = by_start[low:high]
        rows = rows[_shared(_names(words[starts[rows]]))]
        at = starts[rows]
        outer = _names(words[at], words[at + 5], words[at + 182], words[at + 187], words[at + 192])
        tied = _shared(outer)
        rows, at, outer = rows[tied], at[tied], outer[tied]
        for shift in range(_PERIOD):
            here = np.flatnonzero(in_cover[(at + shift) % _PERIOD])
            found[rows[here[_shared(_names(outer[here], ranks[at[here] + shift]))]]] = True
        low = high
    return found
