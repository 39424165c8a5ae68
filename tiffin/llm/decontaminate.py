"""Find test items of a benchmark inside documents.

An item counts as leaked into a document that holds at least 80% of the
item's distinct five-word shingles.  A document may be thousands of times
longer than the item, so whole-text similarity says nothing; containment is
searched instead.  Items are partitioned by size.  Every item of a partition
is known by its smallest shingle hashes (its MinHash sketch), one more than
the number of shingles the largest item of the partition may miss: a document
that holds enough of the item then shares at least one of them, so no leak is
passed over.  Documents that hit a sketch are checked against the item's exact
shingles.

The documents are read once for each block of items and never shuffled.  A
block is known to all workers as plain arrays: the texts of its items and the
hashes of their sketches, together of bounded size.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import LOWER, shingle_hashes, span_hashes, text_bytes, text_slices, word_spans
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 16 << 20  # texts and sketches of the items that one pass over the documents carries along
ITEMS_AT_HAND = 256  # items whose exact shingles a worker keeps ready


def shingles(text: str | None, n: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``n`` words, or all words if there are fewer; A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    return set(zip(*[words[i:] for i in range(min(n, len(words)))]))


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """(bytes, starts, ends, text numbers, hashes) of all words."""
    raw, offsets = text_bytes(column)
    raw = LOWER[raw]
    starts, ends, texts = word_spans(raw, offsets)
    return raw, starts, ends, texts, span_hashes(raw, starts, ends)


def _text_shingles(text: str, n: int) -> np.ndarray:
    *_, texts, words = _hashed_words(pa.array([text], pa.string()))
    return np.unique(shingle_hashes(words, texts, min(n, len(words)))[0]) if len(words) else np.empty(0, np.uint64)


def _sketches(n: int, least: float):
    """(item, text, words in a shingle, sketch) of every item with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sketches = [], []
            for text in batch.column(1).to_pylist():
                hashes = _text_shingles(text, n)
                largest = (1 << len(hashes).bit_length()) - 1  # shingles of the largest item in the partition
                lengths.append(min(n, len(text.encode().split())))
                sketches.append(hashes[:largest - math.ceil(least * largest) + 1].view(np.int64))
            rows = [*batch.columns, pa.array(lengths, pa.int32()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(rows, ["item", "item_text", "length", "sketch"]).filter(
                pa.array([length > 0 for length in lengths], pa.bool_()))

    return run


def _search(block, n: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known, lengths, keys, owners = block.value

        @functools.lru_cache(ITEMS_AT_HAND)
        def item(number: int) -> tuple[set, np.ndarray]:
            return shingles(known[number], n), _text_shingles(known[number], n)

        for batch in text_slices(batches, "text"):
            raw, starts, ends, texts, words = _hashed_words(batch.column(1))
            rows = {}
            for length in np.unique(lengths).tolist():
                hashes, firsts = shingle_hashes(words, texts, length)
                at = np.searchsorted(keys, hashes)
                hits = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == hashes)
                after = np.searchsorted(keys, hashes[hits], side="right")
                counts = after - at[hits]
                numbers = owners[np.arange(counts.sum()) + np.repeat(after - np.cumsum(counts), counts)]
                pairs = np.unique(np.stack([np.repeat(texts[firsts[hits]], counts), numbers]), axis=1)
                bounds = np.searchsorted(texts[firsts], np.arange(batch.num_rows + 1))
                for text, number in pairs[:, lengths[pairs[1]] == length].T.tolist():
                    exact, wanted = item(number)
                    here = slice(bounds[text], bounds[text + 1])
                    own = {tuple(raw[starts[w]:ends[w]].tobytes() for w in range(first, first + length))
                           for first in firsts[here][np.isin(hashes[here], wanted)].tolist()}
                    if (shared := len(exact & own)) >= least * len(exact):
                        key = text, ids[number]
                        rows[key] = max(rows.get(key, (0, 0, 0)), (shared / len(exact), shared, len(exact)))
            found = sorted(rows)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([text for text, _ in found], pa.int64())), pa.array([i for _, i in found], pa.int64()),
                *(pa.array([rows[key][k] for key in found], pa.int64()) for k in (1, 2)),
            ], ["id", "item_id", "shared_shingles", "item_shingles"])

    return run


def _blocks(items: DataFrame) -> Iterator[tuple]:
    """(ids, texts, shingle lengths, sketch hashes in order, their items) of blocks that hold all texts of an item together."""
    def packed(block: list) -> tuple:
        ids, texts, lengths, sketches = zip(*block)
        keys = np.concatenate([np.array(s, np.int64) for s in sketches]).view(np.uint64)
        owners = np.repeat(np.arange(len(ids)), [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        return ids, texts, np.array(lengths), keys[order], owners[order]

    block, size = [], 0
    for item, rows in items.groupBy("item").agg(F.collect_list(F.struct("item_text", "length", "sketch"))).toLocalIterator():
        more = sum(4 * len(r.item_text) + 16 * len(r.sketch) for r in rows)
        if block and size + more > BLOCK_BYTES:
            yield packed(block)
            block, size = [], 0
        block += [(item, *r) for r in rows]
        size += more
    if block:
        yield packed(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
               containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and item found in it.

    Columns: the document's id, the integer ``item_id``, ``shared_shingles``,
    ``item_shingles`` and ``containment``, their ratio.  An item of fewer than
    ``shingle_words`` words is one shingle.  NULL texts and those without words
    match nothing.  Repeated items are reported once; of an id with several
    texts the best match counts.  Other columns are ignored; an empty table on
    either side gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "leaks")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).alias("item_text")).dropna().distinct()
    sketched = items.mapInArrow(_sketches(shingle_words, containment), "item bigint, item_text string, length int, sketch array<bigint>")
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item_id bigint, shared_shingles bigint, item_shingles bigint"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in _blocks(sketched):
        known = spark.sparkContext.broadcast(block)
        texts.mapInArrow(_search(known, shingle_words, containment), schema).write.mode("append").parquet(folder)
        known.destroy()
    return spark.read.schema(schema).parquet(folder).select(
        F.col("id").alias(id_col), "item_id", "shared_shingles", "item_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
