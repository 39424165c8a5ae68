"""Ranked lexical search: the best documents for every item of a query table.

Scores depend only on how often a document has the items' terms and on its
length, so documents that agree in both form a class: copies, templates and
the many documents of which the items know little.  Documents are reduced to
bags, the items' terms in them with their frequencies; equal bags of equal
length measure are found by hash and compared in full.  Each class is scored
once, and only the classes that win a place for some item are expanded into
their documents, by ascending id.  No task ever holds the members of a class.

Items are worked through in blocks of bounded size; each block's terms and the
items that hold them are known to all workers while they read the documents.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.text import LOWER, text_pieces, text_slices, word_array
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP = 20
BLOCK_BYTES = 4 << 20  # text of the items that one pass over the documents carries along
SCORES = 1 << 17  # scores that a worker holds at a time

TERM_ENDS = np.ones(256, bool)
TERM_ENDS[128:] = False
TERM_ENDS[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = False


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys``, sorted, with the sums of their counts."""
    found, place = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, place, counts)
    return found, sums


def _bags(vocabulary):
    """(id, number of terms, bag) of every text; a bag lists (term number, frequency) pairs by term number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.large_binary())
        width = max(len(known), 1)
        for batch in text_slices(batches, "text"):
            sizes, keys, counts = np.zeros(batch.num_rows, np.int64), [], []
            for raw, offsets, first in text_pieces(batch.column(1), TERM_ENDS):
                terms, _, texts = word_array(LOWER[raw], offsets, TERM_ENDS)
                np.add.at(sizes, texts + first, 1)
                numbers = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy()
                hits = numbers >= 0
                found, n = np.unique((texts[hits] + first) * width + numbers[hits], return_counts=True)
                keys.append(found)
                counts.append(n)
            keys, counts = _add_up(np.concatenate(keys), np.concatenate(counts))
            texts, terms = np.divmod(keys, width)
            pairs = np.stack([terms, counts], axis=1).astype(np.int32)
            ends = np.searchsorted(texts, np.arange(batch.num_rows + 1)) * 8
            bags = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(pairs.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), bags.cast(pa.binary())], ["id", "terms", "bag"])

    return run


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term number, frequency) of all entries of the bags."""
    pairs = np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), pc.binary_length(bags).to_numpy() // 8), pairs[:, 0], pairs[:, 1]


def _document_frequencies(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column(0))[1], minlength=width)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    return run


class Postings:
    """For every term its weight and the items that hold it, with the term's frequency in each."""

    def __init__(self, items: list[Counter], numbers: dict[bytes, int], weights: np.ndarray):
        entries = sorted((numbers[term], item, n) for item, terms in enumerate(items) for term, n in terms.items())
        terms, self.items, self.counts = np.array(entries, np.int64).reshape(-1, 3).T.copy()
        self.starts = np.searchsorted(terms, np.arange(len(numbers) + 1))
        self.weights, self.n_items = weights, len(items)

    def scores(self, rows: int, owners: np.ndarray, terms: np.ndarray, frequencies: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores of ``rows`` documents, given by their bags' entries and length measures ``m``, for each item."""
        value = self.weights[terms] * (1_000_000_000 * frequencies // (1000 * frequencies + 12 * m[owners]))
        holders = self.starts[terms + 1] - self.starts[terms]
        before = np.cumsum(holders) - holders
        at = np.arange(holders.sum()) + np.repeat(self.starts[terms] - before, holders)
        scores = np.zeros(rows * self.n_items, np.int64)
        np.add.at(scores, np.repeat(owners * self.n_items, holders) + self.items[at], np.repeat(value, holders) * self.counts[at])
        return scores.reshape(rows, self.n_items)


def _best_classes(postings_data, top: int):
    """(item, score, first) of the ``top`` classes of this task for each item; ``first`` is a class's smallest id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = Postings(*postings_data.value)
        best = np.empty((3, 0), np.int64)  # item, score, first
        least = np.zeros(postings.n_items, np.int64)  # what a class must reach to be among the best
        step = max(1, SCORES // max(postings.n_items, 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                firsts, m = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                scores = postings.scores(rows.num_rows, *_pairs(rows.column(2)), m)
                row, item = np.nonzero((scores > 0) & (scores >= least))
                best = np.concatenate([best, [item, scores[row, item], firsts[row]]], axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                full = best[:, place == top - 1]
                least[full[0]] = full[1]
                best = best[:, place < top]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["item", "score", "first"])

    return run


def terms_of(text: str) -> Counter:
    """The terms of a text, runs of digits, letters and other characters beyond ASCII, with their frequencies; A-Z count as a-z."""
    raw = np.frombuffer(text.encode(), np.uint8)
    return Counter(word_array(LOWER[raw], np.array([0, len(raw)]), TERM_ENDS)[0].to_pylist())


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[Counter]]]:
    """(ids, terms) of items, in blocks of bounded text."""
    ids, terms, size = [], [], 0
    for item, texts in items.groupBy("item").agg(F.sort_array(F.collect_set("text"))).toLocalIterator():
        if ids and size + sum(map(len, texts)) > BLOCK_BYTES:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(sum((terms_of(text) for text in texts), Counter()))
        size += sum(map(len, texts))
    if ids:
        yield ids, terms


def _stored(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _search(spark: SparkSession, texts: DataFrame, ids: list[int], items: list[Counter], top: int, folder: str) -> DataFrame:
    """(item_id, id, score) of each item's best documents, at least ``top`` if there are so many."""
    sc = spark.sparkContext
    vocabulary = sorted(set().union(*items))
    terms = sc.broadcast(vocabulary)
    bags = _stored(texts.mapInArrow(_bags(terms), "id bigint, terms bigint, bag binary").where("terms > 0"), f"{folder}/bags")
    terms.destroy()
    n, length = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    frequencies = np.zeros(len(vocabulary), np.int64)
    found = bags.select("bag").mapInArrow(_document_frequencies(len(vocabulary)), "term bigint, df bigint")
    for term, df in found.groupBy("term").agg(F.sum("df")).collect():  # a row for each term of the block
        frequencies[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)

    # 25 * terms * n may pass 64 bits, the quotient doesn't.
    measure = F.expr(f"75 + (25 * CAST(terms AS DECIMAL(18, 0)) * CAST({n} AS DECIMAL(18, 0))) DIV CAST({max(length, 1)} AS DECIMAL(18, 0))")
    bags = bags.where("id IS NOT NULL AND length(bag) > 0").select("id", measure.alias("m"), "bag")
    classes = bags.groupBy("m", "bag").agg(F.min("id").alias("first")).select("first", "m", "bag")
    postings = sc.broadcast((items, {term: k for k, term in enumerate(vocabulary)}, weights))
    scored = classes.mapInArrow(_best_classes(postings, top), "item bigint, score bigint, first bigint")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "first"))
    winners = _stored(scored.withColumn("place", place).where(F.col("place") <= top).drop("place"), f"{folder}/winners")
    postings.destroy()

    # The documents of the winning classes: those whose bag and length measure equal the first member's.
    wanted = _stored(bags.join(winners.select(F.col("first").alias("id")).distinct(), "id").withColumnRenamed("id", "first"),
                     f"{folder}/classes")
    members = bags.join(wanted, ["m", "bag"]).select("first", "id")
    members = members.withColumn("place", F.row_number().over(Window.partitionBy("first").orderBy("id"))).where(F.col("place") <= top)
    names = spark.createDataFrame(list(enumerate(ids)), "item bigint, item_id bigint")
    return members.join(winners, "first").join(names, "item").select("item_id", "id", "score")


def best_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: (item_id, rank, doc_id, score).

    A document scores the sum, over the item's terms with repeats, of the
    term's weight times a measure of its frequency that saturates, the sooner
    the shorter the document.  Rare terms weigh more.  Equal scores are ranked by
    ascending id.  Ids are whole numbers.

    NULL and empty texts have no terms and find nothing.  Documents without an
    id count in the statistics but are not returned.  Repeated items are
    searched once; an item with several texts is searched for the terms of all.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "search")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    queries = items.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).cast("string").alias("text")).dropna()
    found = spark.createDataFrame([], "item_id bigint, id bigint, score bigint")
    for number, (ids, terms) in enumerate(_item_blocks(queries)):
        found = found.unionByName(_search(spark, texts, ids, terms, top, f"{folder}/{number}"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def benchmark_search(spark, root: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
