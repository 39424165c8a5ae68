"""Find phrases whose words occur together far more often than by chance.

Phrases are counted without loss and without a dictionary in the workers.  A
word's id is its 64-bit hash, under a seed for which no two words of the
corpus share an id.  The packed ids of a phrase go through an invertible
permutation that turns the first one into a quotient depending on all of them;
the others are the remainder, kept in full.  Sorting by quotient brings equal
phrases together, so each worker turns its texts into sorted (quotient,
remainder, count) entries, and adding up equal entries merges the filters of
all workers.  From the entries that stay, the inverse permutation gives the
words back.

A phrase can't be more frequent than its parts.  Pairs are counted where both
words reached the least count, longer phrases where all their pairs did.  Which
did is passed on as a bitmap of fixed size over hashes: a mix-up there counts a
phrase in vain but never loses one, so the bitmap needs no growth.  The texts
are read three times: for words, pairs and longer phrases.
"""

from __future__ import annotations

import functools
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.text import BASE, LOWER, mixed, text_pieces, text_slices, word_array
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
BITMAP_BITS = 1 << 26  # 8 MB for each worker, whatever the size of the corpus
SLICE_BYTES = 2 << 20  # texts whose phrases a worker counts together
SALTS = 16  # parts that a join deals a frequent word's phrases to

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[list(b" \t")] = True
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def _rest(ids: list[np.ndarray]) -> np.ndarray:
    total = np.full(len(ids[0]), len(ids), np.uint64)
    for column in ids[1:]:
        total = mixed(total * np.uint64(BASE) + column)
    return total


def quotients(ids: list[np.ndarray]) -> np.ndarray:
    """The quotient of every phrase, given as columns of word ids; ``ids[1:]`` is its remainder."""
    return ids[0] * np.uint64(BASE) + _rest(ids)


def first_words(quotient: np.ndarray, remainder: list[np.ndarray]) -> np.ndarray:
    """The first word ids of phrases, from their quotients and remainders."""
    return (quotient - _rest([quotient, *remainder])) * INVERSE


def count_equal(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(position of one row, number of rows) for equal rows of ``columns``, sorted by the first column.

    Rows that differ beyond an equal first column may leave an entry in two parts.
    """
    if not len(columns[0]):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(columns[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
    heads = np.flatnonzero(new)
    return order[heads], np.diff(np.append(heads, len(order)))


def _words(batches: Iterator[pa.RecordBatch], seed: int):
    """(languages, language of each word, word ids, distinct words, word numbers, piece numbers) of parts of the texts."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        langs = batch.column(0).dictionary_encode()
        numbers = langs.indices.to_numpy()
        for raw, offsets, first in text_pieces(batch.column(1), PIECE_ENDS, SLICE_BYTES):
            raw = LOWER[raw]
            words, starts, texts = word_array(raw, offsets, WORD_ENDS)
            words = words.dictionary_encode()
            ids = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.dictionary.to_pylist()], np.uint64)
            codes = words.indices.to_numpy()
            ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[raw])])
            yield langs.dictionary, numbers[texts + first], ids, words.dictionary, codes, ends[starts] + texts


def _count_words(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, langs, ids, words, codes, _ in _words(batches, seed):
            keys, counts = np.unique(langs.astype(np.int64) * max(len(words), 1) + codes, return_counts=True)
            langs, codes = np.divmod(keys, max(len(words), 1))
            yield pa.RecordBatch.from_arrays([
                names.take(pa.array(langs)), pa.array(ids[codes].view(np.int64)),
                words.take(pa.array(codes)).cast(pa.large_string()).cast(pa.string()), pa.array(counts),
            ], ["lang", "id", "word", "n"])

    return run


def _language_keys(names: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(name.encode()) for name in names.to_pylist()], np.uint64)


def _bit(quotient: np.ndarray, language: np.ndarray) -> np.ndarray:
    return mixed(quotient ^ language) & np.uint64(BITMAP_BITS - 1)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        at = _bit(batch.column(1).to_numpy().view(np.uint64), _language_keys(langs.dictionary)[langs.indices.to_numpy()])
        bits = np.uint64(1) << (at & np.uint64(63))
        yield pa.RecordBatch.from_arrays([
            pa.array((at >> np.uint64(6)).astype(np.int32)), pa.array(bits.view(np.int64))], ["slot", "bits"])


def _bitmap(entries: DataFrame):
    """The bitmap of (lang, quotient) pairs, known to all workers."""
    slots = entries.select("lang", "quotient").mapInArrow(_mark, "slot int, bits bigint").groupBy("slot").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[slots.column(0).to_numpy()] = slots.column(1).to_numpy().view(np.uint64)
    return entries.sparkSession.sparkContext.broadcast(bitmap)


def _count_phrases(sizes: range, known_size: int, seed: int, frequent):
    """Entries of the phrases of ``sizes`` words in which every run of ``known_size`` words may be frequent.

    Shorter remainders are filled up with zeros.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = frequent.value
        for names, langs, ids, _, codes, pieces in _words(batches, seed):
            words, runs = ids[codes], len(codes) - known_size + 1
            if runs < 1:
                continue
            at = _bit(quotients([words[k:k + runs] for k in range(known_size)]), _language_keys(names)[langs[:runs]])
            known = (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
            for size in sizes:
                places = max(0, len(codes) - size + 1)
                whole = pieces[:places] == pieces[len(codes) - places:]
                for k in range(size - known_size + 1):
                    whole &= known[k:k + places]
                at = np.flatnonzero(whole)
                columns = [words[at + k] for k in range(size)]
                columns[0], owners = quotients(columns), langs[at]
                heads, counts = count_equal([*columns, owners])
                columns = [c[heads] for c in columns] + [np.zeros(len(heads), np.uint64)] * (sizes[-1] - size)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(owners[heads])), pa.array(np.full(len(heads), size, np.int32)),
                     *(pa.array(c.view(np.int64)) for c in columns), pa.array(counts)],
                    ["lang", "size", "quotient", *(f"r{k}" for k in range(1, sizes[-1])), "n"])

    return run


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, ids, n) of entries: the word ids of every phrase in their order."""
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size))
            quotient, *remainder = (rows.column(k).to_numpy().view(np.uint64) for k in range(2, size + 2))
            ids = np.stack([first_words(quotient, remainder), *remainder], axis=1).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * size), pa.array(ids.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists, rows.column(rows.num_columns - 1)], ["lang", "ids", "n"])


def _stored(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def count_corpus_words(texts: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """The table of all (lang, id, word, n), and the seed of the ids, which are unique for each word of a language."""
    for seed in itertools.count():
        found = texts.mapInArrow(_count_words(seed), "lang string, id bigint, word string, n bigint")
        words = _stored(found.groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), f"{folder}/words-{seed}")
        if words.groupBy("lang", "id").count().where("count > 1").isEmpty():
            return words, seed


def _look_up(rows: DataFrame, known: DataFrame, on: list[str]) -> DataFrame:
    """Inner join to the smaller ``known``; rows of a frequent key are dealt to several tasks."""
    salted = rows.withColumn("_salt", F.pmod(F.hash("ids"), F.lit(SALTS)))
    copies = known.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*on, "_salt"]).drop("_salt")


def frequent_phrases(texts: DataFrame, words: DataFrame, seed: int, min_count: int, max_words: int, folder: str) -> DataFrame:
    """(lang, ids, n) of all phrases of 2 to ``max_words`` words with ``min_count`` occurrences."""
    def first_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = quotients([batch.column(1).to_numpy().view(np.uint64)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(entries.view(np.int64))], ["lang", "quotient"])

    entries = words.where(F.col("n") >= min_count).select("lang", "id").mapInArrow(first_entries, "lang string, quotient bigint")
    phrases = []
    for sizes, known_size in ((range(2, 3), 1), (range(3, max_words + 1), 2)):
        if not sizes:
            break
        keys = ["quotient", *(f"r{k}" for k in range(1, sizes[-1]))]
        schema = ", ".join(["lang string, size int", *(f"{k} bigint" for k in keys), "n bigint"])
        frequent = _bitmap(entries)
        found = texts.mapInArrow(_count_phrases(sizes, known_size, seed, frequent), schema)
        merged = found.groupBy("lang", "size", *keys).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        entries = _stored(merged, f"{folder}/entries-{sizes[-1]}")
        frequent.destroy()
        phrases.append(entries.mapInArrow(_restore, "lang string, ids array<bigint>, n bigint"))
    return _stored(functools.reduce(DataFrame.unionByName, phrases), f"{folder}/phrases")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A-Z count as a-z.  Phrases lie between punctuation marks and line breaks,
    have 2 to ``max_words`` words and occur ``a >= min_count`` times, overlaps
    included.  ``n`` is the number of words of the language.  Cut in two parts
    that occur ``l`` and ``r`` times, a phrase scores ``1000 * a * n / (l * r)``,
    rounded down; the cut with the lowest score counts, of equal ones the first.
    A phrase that occurs only as part of one longer phrase is left out.  Equal
    scores are ranked by ``a``, then by the phrase's bytes.

    A NULL language is ``und``.  NULL and empty texts have no words; repeated
    rows count as often as they occur; other columns are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    words, seed = count_corpus_words(texts, folder)
    phrases = frequent_phrases(texts, words, seed, min_count, max_words, folder)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= min_count)
    parts = phrases.unionByName(frequent.select("lang", F.array("id").alias("ids"), "n"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("ids") - 1))).withColumns({
        "left": F.slice("ids", F.lit(1), F.col("cut")), "right": F.slice("ids", F.col("cut") + 1, F.lit(max_words))})
    cuts = _look_up(cuts, parts.select("lang", F.col("ids").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = _look_up(cuts, parts.select("lang", F.col("ids").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    exact = {c: f"CAST({c} AS DECIMAL(18, 0))" for c in ("n", "total", "l", "r")}
    score = F.expr(f"(1000 * {exact['n']} * {exact['total']}) DIV ({exact['l']} * {exact['r']})")
    scored = _look_up(cuts, totals, ["lang"]).groupBy("lang", "ids", "n", "total").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # The counts of longer phrases can only be smaller, so a phrase that has one as frequent has one that is a word longer.
    within = phrases.where(F.size("ids") > 2).select("lang", "n", F.explode(F.array(
        F.slice("ids", F.lit(1), F.size("ids") - 1), F.slice("ids", F.lit(2), F.size("ids") - 1))).alias("ids")).distinct()
    kept = scored.join(within, ["lang", "ids", "n"], "left_anti")

    spelled = _look_up(kept.select("*", F.posexplode("ids").alias("at", "id")), frequent.select("lang", "id", "word"), ["lang", "id"])
    named = spelled.groupBy("lang", "ids", "n", "total", "best").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w"))
    found = named.select("lang", F.array_join("w.word", " ").alias("phrase"), F.col("n").alias("a"), "best.l", "best.r",
                         F.col("total").alias("n"), "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task sorts all phrases of a language.
    shares = found.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    shares = shares.withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(
        F.col("place") <= top)
    ranked = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
