"""Delete later copies of repeated line runs, found with a suffix array over line ids.

Every line is a symbol and every document a string of symbols.  The suffixes
of all documents are sorted by prefix doubling: ranked by their first line,
then by pairs of ranks, which orders them by their first two, four, eight
lines and so on.  Each round is a window inside the documents and a global
ranking of the distinct pairs; a pair held by a third of all suffixes is one
row of that ranking.  Lines that occur once can't be part of a repetition and
leave after the first round, which also bounds the rest of the work.

Suffixes with equal ranks form an interval of the suffix array with a common
prefix.  A run counts as repeated from ``min_words`` words on, and any such
run is made up of shortest runs of that size; two ranks that overlap name each
of these exactly, so sorting stops once the prefixes are that long.  Of equal
runs the first copy stays and the lines of all others go.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.text import text_slices
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 5


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, line number, 64-bit line id, words) of every line with a word; white space at its ends doesn't count."""
    for batch in text_slices(batches, "text"):
        owners, numbers, symbols, words = [], [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            at = 0
            for line in (text or "").split("\n"):
                if count := len(line.split()):
                    owners.append(row)
                    numbers.append(at)
                    symbols.append(xxhash.xxh64_intdigest(line.strip().encode()))
                    words.append(count)
                    at += 1
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()),
            pa.array(np.array(symbols, np.uint64).view(np.int64)), pa.array(words, pa.int32()),
        ], ["id", "line", "symbol", "words"])


def _ranks(rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """(keys, n, rank): for each distinct key how many rows have it and how many have a smaller one."""
    spark = rows.sparkSession
    rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(*keys).withColumn(
        "part", F.spark_partition_id()
    ).write.parquet(folder)
    groups = spark.read.parquet(folder)
    totals = sorted(groups.groupBy("part").agg(F.sum("n")).collect())  # a row for each partition
    before = itertools.accumulate((n for _, n in totals), initial=0)
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before)], "part int, start bigint")
    within = Window.partitionBy("part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return groups.join(starts, "part").select(*keys, "n", (F.col("start") + F.sum("n").over(within) - F.col("n")).alias("rank"))


def sorted_suffixes(lines: DataFrame, depth: int, folder: str) -> DataFrame:
    """``lines`` that occur twice or more, with their suffixes' ranks by 1, 2, 4, ... lines in columns r0, r1, r2, ...

    ``depth`` is the number of lines by which the last ranks must tell suffixes apart.
    """
    spark = lines.sparkSession
    first = _ranks(lines, ["symbol"], f"{folder}/groups0").where("n > 1").select("symbol", F.col("rank").alias("r0"))
    lines.join(first, "symbol").drop("symbol").write.parquet(f"{folder}/ranks0")
    step, level = 1, 0
    while step * 2 <= depth:
        known = spark.read.parquet(f"{folder}/ranks{level}")
        ahead = Window.partitionBy("id").orderBy("line")
        following = F.when(F.lead("line", step).over(ahead) == F.col("line") + step, F.lead(f"r{level}", step).over(ahead))
        pairs = known.withColumn("following", F.coalesce(following, F.lit(-1)))
        keys = [f"r{level}", "following"]
        ranks = _ranks(pairs, keys, f"{folder}/groups{level + 1}").select(*keys, F.col("rank").alias(f"r{level + 1}"))
        pairs.join(ranks, keys).drop("following").write.parquet(f"{folder}/ranks{level + 1}")
        step, level = step * 2, level + 1
    return spark.read.parquet(f"{folder}/ranks{level}")


def shortest_runs(owners: np.ndarray, lines: np.ndarray, words: np.ndarray, ranks: list[np.ndarray],
                  min_words: int) -> tuple[np.ndarray, ...]:
    """(position, length, first rank, last rank) of all shortest runs that hold ``min_words`` from either end."""
    n = len(lines)
    joined = np.zeros(n, bool)
    joined[1:] = (owners[1:] == owners[:-1]) & (lines[1:] == lines[:-1] + 1)
    stretch = np.cumsum(~joined)
    sums = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at = np.arange(n)
    ends = np.searchsorted(sums, sums[:-1] + min_words)  # from each line forwards
    starts = np.searchsorted(sums, sums[1:] - min_words, side="right") - 1  # and backwards
    starts = np.concatenate([at, starts])
    ends = np.concatenate([ends, at + 1])
    inside = (starts >= 0) & (ends <= n)
    starts, ends = starts[inside], ends[inside]
    whole = stretch[starts] == stretch[ends - 1]
    runs = np.unique(np.stack([starts[whole], ends[whole]]), axis=1)
    lengths = runs[1] - runs[0]
    level = np.frexp(lengths)[1] - 1  # the longest prefix length, a power of two, that fits
    table = np.stack(ranks)
    return runs[0], lengths, table[level, runs[0]], table[level, runs[1] - (1 << level)]


def _name_runs(levels: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            table = pa.Table.from_batches([b for b in (kept, batch) if b is not None]).combine_chunks() if kept or batch else None
            if table is None:
                return
            rows = table.to_batches()[0]
            owners = rows.column(0).dictionary_encode().indices.to_numpy()
            # The last document may go on in the next batch.
            whole = len(owners) if batch is None else int(np.searchsorted(owners, owners[-1]))
            kept, rows, owners = rows.slice(whole), rows.slice(0, whole), owners[:whole]
            if whole:
                lines, words, *ranks = (rows.column(i).to_numpy() for i in range(1, 3 + levels))
                at, lengths, a, b = shortest_runs(owners, lines, words, ranks, min_words)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(at)), pa.array(lines[at]), pa.array(lengths.astype(np.int32)),
                    pa.array(a), pa.array(b),
                ], ["id", "line", "length", "a", "b"])
            if batch is None:
                return

    return run


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, line, length): runs of lines, counted without blank ones, that occur earlier.

    Earlier means in a document with a smaller id or further up in the same
    one.  The runs may overlap; together they cover every line that belongs
    to a repeated run of at least ``min_words`` words.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "lines")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(_split_lines, f"id {kind}, line int, symbol bigint, words int").write.parquet(f"{folder}/lines")
    suffixes = sorted_suffixes(spark.read.parquet(f"{folder}/lines"), min_words, folder)
    ranks = [f"r{level}" for level in range(len(suffixes.columns) - 3)]
    runs = suffixes.select("id", "line", "words", *ranks).repartition("id").sortWithinPartitions("id", "line").mapInArrow(
        _name_runs(len(ranks), min_words), f"id {kind}, line int, length int, a bigint, b bigint"
    )
    runs.write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    name = ["length", "a", "b"]
    # Stored by itself, so that the join isn't bound to the grouping's partitions and a frequent run can be split.
    runs.groupBy(*name).agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop(
        "n"
    ).write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    return runs.join(firsts, name).where(F.struct("id", "line") != F.col("first")).select("id", "line", "length")


def _delete(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            text_at = batch.schema.get_field_index(text_col)
            texts, removed = [], []
            for text, spans in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                gone = {n for span in spans or () for n in range(span["line"], span["line"] + span["length"])}
                if gone:
                    numbers, kept = itertools.count(), []
                    for line in text.split("\n"):
                        if not line.split() or next(numbers) not in gone:
                            kept.append(line)
                    text = "\n".join(kept).strip("\n")
                texts.append(text)
                removed.append(len(gone))
            columns = list(batch.columns)
            columns[text_at], columns[-1] = pa.array(texts, pa.string()), pa.array(removed, pa.int64())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "removed_lines"])

    return run


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted, and ``removed_lines``, their number.

    Every row stays, even if no line is left of its text.  Blank lines stay
    unless they end up at either end of a shortened text.  NULL and empty texts
    are returned as they are.  Ids are expected to be unique.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    spans = runs.groupBy("id").agg(F.collect_list(F.struct("line", "length")).alias("_spans"))
    docs = docs.drop("removed_lines", "_spans")
    rows = docs.join(spans, docs[id_col] == spans["id"], "left").select(*[docs[c] for c in docs.columns], "_spans")
    fields = ", ".join(f"`{f.name}` {'string' if f.name == text_col else f.dataType.simpleString()}" for f in docs.schema)
    return rows.mapInArrow(_delete(text_col), f"{fields}, removed_lines bigint")


def documents_without_repeated_lines(spark, root: str) -> DataFrame:
    """All documents, each repeated line run kept in its first place only."""
    return without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
