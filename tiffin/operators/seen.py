"""Removal of repeated whole numbers from a stream, with state that stays small for dense numbers.

Spark's ``dropDuplicates`` keeps one state row per number ever seen.  Numbers
handed out in sequence are dense, so here the state holds one row per block of
``BLOCK`` neighbouring numbers, with the borders of the ranges seen in it: a
block that was seen whole takes two borders.  A sparse block never takes more
than ``BLOCK`` borders of two bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

# The functions below run in Python workers.  Shipping this module by value
# lets workers run them even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BITS = 14
BLOCK = 1 << BLOCK_BITS


def unpack_ranges(borders: bytes) -> np.ndarray:
    """One flag per number of a block, from the places where seen and unseen numbers alternate."""
    flips = np.zeros(BLOCK + 1, np.int8)
    flips[np.frombuffer(borders, np.uint16)] = 1
    return np.cumsum(flips)[:BLOCK] % 2 == 1


def pack_ranges(seen: np.ndarray) -> bytes:
    """The reverse of :func:`unpack_ranges`."""
    return np.flatnonzero(np.diff(seen, prepend=False, append=False)).astype(np.uint16).tobytes()


def _first_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    seen = unpack_ranges(bytes(state.get[0]) if state.exists else b"")
    for batch in batches:
        at = batch["_at"].to_numpy(np.int64)
        new = ~seen[at] & ~batch["_at"].duplicated().to_numpy()
        seen[at] = True
        yield batch.loc[new].drop(columns=["_block", "_at"])
    state.update((pack_ranges(seen),))


def first_arrivals(stream: DataFrame, number: str) -> DataFrame:
    """The first row to arrive with each ``number``, a whole-number column; NULL counts as a number of its own.

    Among rows of one micro-batch any copy may count as the first.  All columns
    must hold numbers, text, dates or booleans.
    """
    value = F.col(number).cast("bigint")
    # Text carries every value, NULL included, through pandas unchanged.
    as_text = [F.col(f.name).cast("string").alias(f.name) for f in stream.schema.fields]
    # A block number never reaches the smallest bigint, which so is free to stand for NULL.
    keyed = stream.select(
        *as_text,
        F.coalesce(F.shiftright(value, BLOCK_BITS), F.lit(-(1 << 63))).alias("_block"),
        F.coalesce(value.bitwiseAND(F.lit(BLOCK - 1)), F.lit(0)).cast("int").alias("_at"),
    )
    kept = keyed.groupBy("_block").applyInPandasWithState(
        _first_arrivals, ", ".join(f"`{c}` string" for c in stream.columns), "borders binary", "append",
        GroupStateTimeout.NoTimeout,
    )
    return kept.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stream.schema.fields])
