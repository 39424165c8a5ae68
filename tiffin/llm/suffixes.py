"""Suffix arrays by induced sorting, in numpy.

Suffixes are classified as smaller or larger than the one that follows.  The
leftmost smaller ones of each run are sorted by the substrings between them,
which are named and, where names repeat, sorted recursively as a shorter
string.  All other suffixes are induced from these in two sweeps over the
buckets of equal first symbols: a suffix in its place puts the one before it
in place.  A sweep handles a bucket's suffixes in a few batches rather than one
by one, so the work stays linear and vectorised.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from tiffin.llm.text import mixed, run_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SYMBOLS = 200  # a string with fewer symbols than this per bucket is sorted by doubling: its batches would be tiny


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the next; the end is smaller than any symbol."""
    n = len(text)
    rises = np.zeros(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    changes = np.ones(n, bool)
    changes[:-1] = text[:-1] != text[1:]
    # Within a run of equal symbols the next change decides.
    decisive = np.where(changes, np.arange(n), n)
    return rises[np.minimum.accumulate(decisive[::-1])[::-1]]


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    n, ends = len(text), np.cumsum(counts)
    starts = ends - counts
    result = np.full(n, -1, np.int32)
    used = np.flatnonzero(counts)

    def put(batch: np.ndarray, free: np.ndarray, step: int, kind: bool) -> None:
        before = batch[batch > 0] - 1
        before = before[smaller[before] == kind]
        if not len(before):
            return
        symbols = text[before]
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order]
        first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        sizes = np.diff(np.append(first, len(symbols)))
        result[free[symbols] + step * (np.arange(len(symbols)) - np.repeat(first, sizes))] = before[order]
        free[symbols[first]] += step * sizes

    seed_symbols = text[seeds]
    seed_ends = np.searchsorted(seed_symbols, np.arange(len(counts)), side="right")
    seed_starts = np.searchsorted(seed_symbols, np.arange(len(counts)))
    free = starts.copy()
    put(np.array([n]), free, 1, False)  # the end itself comes first
    for symbol in used:
        at = starts[symbol]
        while at < free[symbol]:
            at, batch = free[symbol], result[at:free[symbol]]
            put(batch, free, 1, False)
        if seed_starts[symbol] < seed_ends[symbol]:
            put(seeds[seed_starts[symbol]:seed_ends[symbol]], free, 1, False)
    larger_ends, free = free, ends - 1
    for symbol in used[::-1]:
        at = ends[symbol] - 1
        while at > free[symbol]:
            at, batch = free[symbol], result[free[symbol] + 1:at + 1][::-1]
            put(batch, free, -1, True)
        put(result[starts[symbol]:larger_ends[symbol]][::-1], free, -1, True)
    return result


def _doubled(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling, for short strings of many different symbols."""
    n, step = len(text), 1
    ranks = text.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = ranks[step:] + 1
        keys = ranks * (max(n, int(ranks.max()) + 1) + 1) + following
        order = np.argsort(keys, kind="stable")
        new = np.append(False, keys[order[1:]] != keys[order[:-1]])
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(new)
        step *= 2
        if ranks[order[-1]] == n - 1 or step >= n:
            return order.astype(np.int32)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a string of small whole numbers, in order."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    counts = np.bincount(text)
    if n < BATCH_SYMBOLS * np.count_nonzero(counts):
        return _doubled(text)
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induced(text, smaller, leftmost, counts)
    # Seeds in any order within their buckets sort the substrings between them.
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    rough = _induced(text, smaller, seeds, counts)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ordered = rough[is_leftmost[rough]]
    number = np.empty(n, np.int32)
    number[leftmost] = np.arange(len(leftmost))
    stops = np.append(leftmost[1:] + 1, n)
    names_of = run_hashes(mixed(text.astype(np.uint64) + np.uint64(1)), leftmost, stops)
    names_of[-1] += np.uint64(1)  # the last one ends with the text and equals no other
    in_order = names_of[number[ordered]]
    names = np.empty(len(leftmost), np.int64)
    names[number[ordered]] = np.cumsum(np.append(False, in_order[1:] != in_order[:-1]))
    if names.max() + 1 < len(names):
        ordered = leftmost[suffix_array(names)]
    return _induced(text, smaller, ordered, counts)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Permuted common prefixes of a string of bytes.

    For each position: how many bytes, ``limit`` at most, its suffix shares
    with the one sorted before it.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    eight = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(limit + 16, np.uint8)), 8)
    words = np.ascontiguousarray(eight).view(np.uint64).ravel()
    shared = np.zeros(n, np.int64)
    alive = np.flatnonzero(before >= 0)
    for step in range(0, limit, 8):
        differ = words[alive + step] ^ words[before[alive] + step]
        # Whole bytes below the lowest bit that differs; all eight if none does.
        shared[alive] += np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.int64) >> 3
        alive = alive[differ == 0]
    return np.minimum(shared, np.minimum(limit, n - np.maximum(np.arange(n), before)))
