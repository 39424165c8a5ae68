"""Language identification by naive Bayes over hashed character n-grams.

Training counts, per language, the hashed one- to three-character n-grams of
every labelled text; the counts are summed by Spark and become one matrix of
log-probabilities, languages by buckets, whose size is fixed by its two
dimensions.  Scoring looks a whole batch of texts up in that matrix at once
and adds the rows of each text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 16
UNKNOWN = "und"
MAX_LANGUAGES = 1000
_STEPS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def in_training_part(id_col: str) -> Column:
    """The two thirds of the rows, by a checksum of the id, from which models may learn."""
    return F.crc32(F.col(id_col).cast("string")) % 3 != 1


def gram_buckets(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the 1-, 2- and 3-grams that start at each character, and where each text starts.

    Texts are lower-cased and set apart by two blanks; every character that
    is no letter counts as a blank.
    """
    joined = [(t or "").lower() + "  " for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, _LETTER_OR_BLANK[np.minimum(codes, 127)], codes)
    starts = np.cumsum([0, *map(len, joined[:-1])])
    grams, total = [], codes * _STEPS[0]
    for n in range(3):
        if n:
            total = total[:-1] * _STEPS[n] + codes[n:]
        mixed = (total ^ (total >> np.uint32(15))) * _STEPS[1]
        grams.append((mixed >> np.uint32(16)) & np.uint32(BUCKETS - 1))
    return grams, starts


_LETTER_OR_BLANK = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def _count(languages: list[str]):
    number = {lang: i for i, lang in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        texts_seen = np.zeros(len(languages), np.int64)
        for batch in text_slices(batches, "text"):
            langs = np.array([number[x] for x in batch.column(0).to_pylist()])
            texts_seen += np.bincount(langs, minlength=len(languages))
            texts = batch.column(1).to_pylist()
            for lang in np.unique(langs):
                grams, _ = gram_buckets([texts[i] for i in np.flatnonzero(langs == lang)])
                for g in grams:
                    counts[lang] += np.bincount(g, minlength=BUCKETS)
        lang, bucket = np.nonzero(counts)
        seen = np.flatnonzero(texts_seen)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([lang, seen]).astype(np.int32)),
            pa.array(np.concatenate([bucket, np.full(len(seen), -1)]).astype(np.int32)),
            pa.array(np.concatenate([counts[lang, bucket], texts_seen[seen]])),
        ], ["lang", "bucket", "n"])

    return run


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, log-probabilities): one row per language, one column per bucket and a last one for the prior.

    Rows without a text or a language are left out.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    languages = sorted(r[0] for r in rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct values in {lang_col}")
    counts = np.zeros((len(languages), BUCKETS + 1))
    if languages:
        parts = rows.mapInArrow(_count(languages), "lang int, bucket int, n bigint")
        sums = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        counts[sums["lang"], sums["bucket"]] = sums["n"]  # bucket -1, the number of texts, comes last
    grams = counts[:, :-1] + 0.5
    priors = counts[:, -1:] + 1
    return languages, np.log(np.hstack([grams / grams.sum(1, keepdims=True), priors / priors.sum()]))


def _predict(languages: list[str], table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = table.value.astype(np.float32)
        for batch in text_slices(batches, "text"):
            texts = batch.column(1).to_pylist()
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if languages and known.any():
                grams, starts = gram_buckets(texts)
                sums = np.stack([
                    sum(np.add.reduceat(row[g], np.minimum(starts, len(g) - 1), dtype=np.float64) for g in grams)
                    for row in weights
                ]) + table.value[:, -1:]
                odds = np.exp(sums - sums.max(0))
                best, score = odds.argmax(0), 1 / odds.sum(0)
            known &= len(languages) > 0
            names = [languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                ["id", "lang_pred", "score"],
            )

    return run


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per document: its id, ``lang_pred`` and ``score``, the probability that the model gives it (0 to 1).

    A text that is NULL or has no letter, or a model fitted on no rows, gives
    ``und`` with score 0.  Whole texts are scored; other columns are ignored.
    """
    languages, weights = model
    table = docs.sparkSession.sparkContext.broadcast(weights)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_predict(languages, table), f"id {kind}, lang_pred string, score double").withColumnRenamed(
        "id", id_col
    )


def document_languages(spark, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(in_training_part("doc_id")))
    return predict_languages(docs, model).select(
        "doc_id", (~in_training_part("doc_id")).alias("held_out"), "lang_pred", "score"
    )
