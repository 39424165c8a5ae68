"""Arrow helpers that let numpy work on whole batches of texts at once.

They run in Python workers; the module is shipped by value, so executors
need no installed package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 2 << 20  # texts handled together in a worker; a longer text is handled alone
BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column: text i is bytes[offsets[i]:offsets[i + 1]]; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text numbers) of the words of every text: runs of bytes without ``breaks``, by default white space."""
    solid = ~breaks[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, side="right") - 1


def text_pieces(column: pa.Array, breaks: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(bytes, offsets, number of the first text) of the texts; one longer than ``limit`` comes in pieces.

    Pieces end after a byte marked in ``breaks``, so whatever lies between two such bytes stays whole.
    """
    raw, offsets = text_bytes(column)
    if len(raw) <= limit or len(offsets) > 2:
        yield raw, offsets, 0
        return
    start = 0
    while start < len(raw):
        stop = min(start + limit, len(raw))
        while stop < len(raw) and not breaks[raw[stop - 1]]:
            found = np.flatnonzero(breaks[raw[stop:stop + 4096]])
            stop = min(stop + (int(found[0]) + 1 if len(found) else 4096), len(raw))
        yield raw[start:stop], np.array([0, stop - start]), 0
        start = stop


def word_array(raw: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words as an Arrow array, their starts, their text numbers), words being runs of bytes without ``breaks``."""
    starts, ends, texts = word_spans(raw, offsets, breaks)
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(raw[~breaks[raw]])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers), starts, texts


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of runs of 64-bit values; equal runs have equal hashes wherever they stand."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span of bytes; equal spans have equal hashes wherever they stand."""
    return run_hashes(BYTE_VALUES[raw], starts, ends)


def shingle_hashes(words: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first word numbers) of all runs of ``n`` words that lie within one text."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = np.flatnonzero(texts[:count] == texts[n - 1:])
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + words[k:k + count]
    return mixed(total[inside]), inside
