"""Quality rules for documents: a table of thresholds compiled into Spark columns.

Everything is built-in Spark functions inside one projection over the texts:
no user functions, no shuffle and no join, so the filter runs wherever the
texts are read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as was at by an be this are from or "
    "le la les des de du et en un une que qui est pour dans par sur au avec pas il "
    "der die das und den von zu mit sich ist im nicht ein eine auf für dem auch es "
    "el los las del se con por una su al lo como más no y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``numerator / denominator`` lies within the bounds, both included."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        top, bottom = F.col(self.numerator), F.col(self.denominator)
        checks = [top >= self.low * bottom] if self.low is not None else []
        checks += [top <= self.high * bottom] if self.high is not None else []
        return F.lit(True) if not checks else checks[0] if len(checks) == 1 else checks[0] & checks[1]


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2, 12),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_words_per_word", "n_stop_words", "n_words", low=0.06),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's loops look at it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SPACES}]+"))


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the text.

    The windows' 64-bit hashes are sorted with their positions, so equal
    windows end up side by side and the cost stays near-linear in very long
    texts.
    """
    def in_order(entries: Column) -> Column:
        def repeated(entry: Column, i: Column) -> Column:
            before = F.get(entries, i - 1)["h"]
            after = F.get(entries, i + 1)["h"]
            return F.coalesce(entry["h"] == before, F.lit(False)) | F.coalesce(entry["h"] == after, F.lit(False))

        return F.filter(entries, repeated)

    def windows(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )
        found = _let(F.sort_array(hashes), in_order)
        starts = _let(F.sort_array(F.transform(found, lambda e: e["i"])), lambda s: F.aggregate(
            s, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        ))
        return F.when(F.size(w) < 3, 0).otherwise(starts)

    return _let(words, windows)


def with_quality_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without its text, plus the measures and verdicts of the rules.

    Measures (long): ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in three-word
    windows found twice or more), ``n_stop_words`` and ``n_lines`` (lines with
    a word).  ``base_failed`` marks texts of fewer than 50 words or with more
    than half of their words repeated; ``failed_rules`` names the thresholds
    missed; ``kept`` is true if neither objects.  Words are runs without ASCII
    white space.  A NULL text has no word.  Columns of ``docs`` that clash
    with these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    measures = _let(_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(stop_words))).cast("long").alias("n_stop_words"),
    ))
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    measured = docs.withColumns({
        "_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")), "_words": measures, "_lines": line_counts,
    }).drop(text_col)
    measured = measured.withColumns({
        "n_words": F.col("_words.n_words"), "word_chars": F.col("_words.word_chars"),
        "n_symbols": F.col("_symbols").cast("long"), "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": F.col("_words.n_repeat_words"), "n_stop_words": F.col("_words.n_stop_words"),
        "n_lines": F.col("_lines.n_lines"),
    }).drop("_symbols", "_words", "_lines")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    failed = F.filter(F.array(*[F.when(~r.passes(), r.name) for r in rules]), lambda name: name.isNotNull())
    return measured.withColumns({"base_failed": base_failed, "failed_rules": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def document_quality_rules(spark, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines", "failed_rules",
    )
