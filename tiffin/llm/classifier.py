"""Quality classifier: a sparse ensemble of readable rules over text statistics.

A small random forest proposes rules: every path from a root into a tree is a
conjunction such as ``symbols > 0.02 and stop_words <= 0.1``.  A logistic
regression with a lasso penalty weighs them and drops most.  What is left is
compiled into one Spark column expression, so scoring needs no model object.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tiffin.llm.language import in_training_part
from tiffin.llm.rules import STOP_WORDS
from tiffin.llm.text import span_hashes, text_bytes, text_slices, word_spans
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TRAINING_ROWS = 40_000  # labelled documents a model is fitted on; more are thinned out by a hash of their id
TREES = 20
TREE_DEPTH = 3
LASSO = 0.002
STATISTICS = (
    "words", "word_bytes", "upper_case", "digits", "symbols", "exclamations", "other_marks",
    "stop_words", "repeated_lines", "words_per_line", "distinct_words",
)
_BYTES = "_statistics"


def _marked(values: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(values)] = 1
    return table


_CLASSES = {
    "upper_case": _marked(bytes(range(65, 91))), "digits": _marked(b"0123456789"), "symbols": _marked(b"#*$%&|<>"),
    "exclamations": _marked(b"!?"), "other_marks": _marked(b"\"'()+-/:;=@[\\]^_`{}~"),
}


def _span_set(words: list[str]) -> np.ndarray:
    raw, offsets = text_bytes(pa.array(words))
    return np.sort(span_hashes(raw, offsets[:-1], offsets[1:]))


def _distinct(owners: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(owners[new], minlength=count)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of every text; all zero for a text without words."""
    raw, offsets = text_bytes(texts)
    n = len(texts)
    starts, ends, owners = word_spans(raw, offsets)
    hashes = span_hashes(raw, starts, ends)
    words = np.bincount(owners, minlength=n)
    some = np.maximum(words, 1)
    word_bytes = np.bincount(owners, ends - starts, n)
    frequent = _span_set([*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)])
    stops = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes

    breaks = raw == 10
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    edge[1:] |= breaks
    edge = np.flatnonzero(edge)
    first_words = np.searchsorted(starts, edge)
    lines = np.flatnonzero(np.diff(first_words) > 0)  # lines that hold a word
    line_starts, line_ends = edge[lines], edge[lines + 1]
    line_ends = line_ends - (breaks[line_ends - 1] if len(lines) else 0)
    line_owners = owners[first_words[lines]] if len(lines) else np.empty(0, np.int64)
    n_lines = np.maximum(np.bincount(line_owners, minlength=n), 1)
    distinct_lines = _distinct(line_owners, span_hashes(raw, line_starts, line_ends), n)

    found = {"words": words, "word_bytes": word_bytes / some}
    for name, table in _CLASSES.items():
        sums = np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])
        found[name] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(word_bytes, 1)
    found["stop_words"] = np.bincount(owners, stops, n) / some
    found["repeated_lines"] = np.where(words > 0, 1 - distinct_lines / n_lines, 0)
    found["words_per_line"] = words / n_lines
    found["distinct_words"] = _distinct(owners, hashes, n) / some
    return {name: np.asarray(found[name], float) for name in STATISTICS}


def _append_statistics(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            found = statistics(batch.column(batch.schema.get_field_index(text_col)))
            measured = pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, measured], [*batch.schema.names, _BYTES])

    return run


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``_statistics``, that holds the statistics of each text."""
    docs = docs.drop(_BYTES)
    kept = StructType([StructField(name, DoubleType()) for name in STATISTICS])
    return docs.mapInArrow(_append_statistics(text_col), StructType([*docs.schema, StructField(_BYTES, kept)]))


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules, each a tuple of (statistic, "<=" or ">", threshold), with their weights."""

    intercept: float
    rules: tuple[tuple[tuple[str, str, float], ...], ...] = ()
    weights: tuple[float, ...] = ()

    def score(self) -> Column:
        """Probability of label 1, as an expression over the ``_statistics`` column."""
        terms = [F.when(condition(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in zip(self.rules, self.weights)]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def condition(rule: tuple[tuple[str, str, float], ...]) -> Column:
    whole = F.lit(True)
    for name, sign, threshold in rule:
        value = F.col(f"{_BYTES}.{name}")
        whole = whole & (value <= threshold if sign == "<=" else value > threshold)
    return whole


def tree_rules(description: str) -> list[tuple[tuple[str, str, float], ...]]:
    """All distinct paths of the trees in a forest's ``toDebugString``."""
    rules: dict = {}
    path: list = []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3], float(found[4]))))
            rules[tuple(step for _, step in path)] = None
    return list(rules)


def training_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                    max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(id, label) of the training part; of more than ``max_rows`` rows about that many, drawn by a hash of their id."""
    known = labels.where(F.col(label_col).isin(0, 1) & in_training_part(id_col)).select(
        F.col(id_col), F.col(label_col).cast("double").alias("label")
    )
    share = min(1.0, max_rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Learn from the labelled documents of the training part.

    ``measured`` has ``id_col`` and ``_statistics``, at least for the
    documents that :func:`training_labels` draws; no others are used.
    If only one label occurs the model is its frequency, without labels 0.5.
    """
    spark = measured.sparkSession
    drawn = training_labels(labels, id_col, label_col, max_rows)
    folder = new_run_folder(spark, "classifier")
    features = array_to_vector(F.array(*[F.col(f"{_BYTES}.{name}") for name in STATISTICS]))
    # Not coalesce(), which would have eight tasks read and measure all texts.
    measured.select(id_col, _BYTES).join(drawn, id_col).repartition(8).write.parquet(f"{folder}/training")
    rows = spark.read.parquet(f"{folder}/training").withColumn("features", features).cache()
    try:
        total, good = rows.agg(F.count("label"), F.sum("label")).first()
        if not total or good in (0, total):
            share = (good + 1) / (total + 2) if total else 0.5
            return RuleEnsemble(float(np.log(share / (1 - share))))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=7).fit(rows)
        rules = tree_rules(forest.toDebugString)
        hits = array_to_vector(F.array(*[condition(r).cast("double") for r in rules]))
        coded = rows.select("label", hits.alias("features"))
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(coded)
    finally:
        rows.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return RuleEnsemble(float(fitted.intercept), tuple(r for r, _ in kept), tuple(w for _, w in kept))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Per document: its id, ``held_out``, ``score`` (0 to 1; higher is better) and ``predicted`` (0 or 1).

    Only the text counts for the score; a NULL or empty text is scored by its
    statistics, which are zero.  Labels of unknown documents and NULL labels
    are ignored.  ``held_out`` marks the third that models never learn from.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "statistics")
    with_statistics(docs.select(id_col, text_col), text_col).drop(text_col).write.parquet(folder)
    measured = spark.read.parquet(folder)
    model = fit_quality(measured, labels, id_col, label_col)
    return measured.select(id_col, (~in_training_part(id_col)).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_quality(spark, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
