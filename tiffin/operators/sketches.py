"""Approximate aggregates and reproducible sampling.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which take a few
bytes for a small group, and quantiles Greenwald-Khanna summaries
(``percentile_approx``); both merge partial sketches per map task, so memory
per group is bounded however hot the group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, log2_buckets: int = 12,
                    alias: str = "approx_users") -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group; the standard error is about 1.6% with 2**12 buckets."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_buckets))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group; rank error at most n / ``accuracy``."""
    probs = list(probabilities.values())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(*keys, "items", *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)])


def heavy_hitters(df: DataFrame, key: str, share: float, alias: str = "approx_lines") -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their row counts.

    Counts are exact: a per-key count is combined inside each map task, so
    only (key, partial count) pairs are shuffled, and the threshold needs one
    scalar, the total row count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    total = df.count()
    return counts.where(F.col(alias) >= F.lit(share * total))


def unit_hash(cols: Sequence[Column | str], seed: int) -> Column:
    """A reproducible pseudo-uniform number in [0, 1) per row from its identity columns."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(F.lit(seed), *exprs), F.lit(HASH_RANGE)) / float(HASH_RANGE)


def bernoulli_sample(df: DataFrame, fraction: float | Column, seed: int, id_cols: Sequence[Column | str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the row's identity and the seed, not a random
    number drawn in the task, so it does not depend on partitioning or on a
    task being retried: the same input and seed give the same rows.
    """
    return df.where(unit_hash(id_cols, seed) < fraction)


def sample_lines(df: DataFrame, fraction: float, seed: int, number: str = "serial_no") -> DataFrame:
    """A Bernoulli sample of rows that are copies of each other if they agree in ``number``.

    Each row is drawn by its number and its place among the copies, so the
    sample doesn't change when the input is moved, copied or written anew.
    Only the numbers are counted; of the whole rows no more than the sampled
    ones are shuffled.
    """
    firsts = bernoulli_sample(df, fraction, seed, [number, F.lit(1)]).dropDuplicates([number])
    repeated = df.groupBy(number).agg(F.count(F.lit(1)).cast("int").alias("_copies")).where("_copies > 1")
    places = repeated.select(number, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy"))
    drawn = bernoulli_sample(places, fraction, seed, [number, "_copy"])
    return firsts.unionByName(df.join(drawn, number).dropDuplicates([number, "_copy"]).select(df.columns))
