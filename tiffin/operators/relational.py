"""Generic relational operators: projection, key filters, previews,
deduplication and dimension lookups.  They know nothing about restaurants.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast to the fact side when the caller knows its row
# count and rows x estimated row width stays within this many bytes; larger
# ones go through a shuffle join, where adaptive execution splits skewed key
# partitions.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

HASH_JOIN_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
TASK_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# Estimated bytes per value by type, for the broadcast size bound (text is
# counted generously, as names and addresses run long).
_TYPE_BYTES = {"string": 48, "binary": 48, "date": 4, "int": 4, "float": 4, "smallint": 2, "tinyint": 1,
               "boolean": 1}


def drop_index_column(df: DataFrame, column: str = "serial_no") -> DataFrame:
    """Remove the export's row-number column (after deduplication has used it)."""
    return df.drop(column)


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``{source: target}`` in output order."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in items])


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL."""
    return df.na.drop(how="any", subset=list(cols))


def preview(df: DataFrame, cols: Sequence[str], n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """A repeatable ``n``-row preview: sort (NULLs first), then take ``n``.

    Spark plans sort + limit as a per-partition top-n followed by a merge of
    ``n`` rows per partition, so no task ever sorts the whole table.
    """
    order = [F.col(c).asc_nulls_first() for c in (order_by or cols)]
    return df.select(*cols).orderBy(*order).limit(n)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: str = "serial_no") -> DataFrame:
    """Keep one whole row per key: the one with the lowest ``order_by``.

    Written as ``groupBy(keys).min(struct(order_by, ...))`` so that each map
    task first reduces its own copies of a key (partial aggregation): a key
    held by a third of all rows still ships one row per task to the shuffle.
    Remaining columns break ties, so the survivor is deterministic.  A NULL
    key forms one group, like any other value.  Every column of ``df`` travels
    through the shuffle, so project away unneeded columns first.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    kept = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_kept")
    out = df.groupBy(*keys).agg(kept)
    return out.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in df.columns])


def _value_bytes(dtype) -> int:
    name = dtype.simpleString()
    if name.startswith(("array", "map", "struct")):
        return 256
    return _TYPE_BYTES.get(name.split("(")[0], 8)


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Generous estimate of ``rows`` rows of ``df`` in memory, from its column types."""
    return rows * (16 + sum(_value_bytes(f.dataType) for f in df.schema.fields))


def prefer_hash_joins(spark: SparkSession) -> None:
    """Let the session look rows up in hash tables where each task's part of the smaller side is small.

    A sort-merge join sorts both sides, so a key that many rows share takes as
    much memory as its rows.  A session that has its own limit keeps it.
    """
    if spark.conf.get(HASH_JOIN_CONF) in ("0", "0b"):
        spark.conf.set(HASH_JOIN_CONF, "64m")


def limit_task_input(spark: SparkSession) -> None:
    """Let a task take in up to 16 MB of shuffled rows or 32 MB of files, a quarter of Spark's defaults.

    Keys and counts compress well: grouping 1 MB of them takes up to 18 MB of
    a task's memory.  A session that has its own sizes keeps them.
    """
    for name, default, size in ((TASK_BYTES_CONF, "67108864b", "16m"), (SCAN_BYTES_CONF, "134217728b", "32m")):
        if spark.conf.get(name) == default:  # how Spark states it
            spark.conf.set(name, size)


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    dim_rows: int | None = None,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Many-to-one equi-join of a fact table to a dimension unique on ``dim_key``.

    ``how`` is ``"inner"`` (drop orphans) or ``"left"`` (keep every fact row
    and its own key).  When the dimension's row count is known and its
    estimated size is within ``broadcast_max_bytes`` it is broadcast, which
    avoids shuffling the fact table at all; otherwise Catalyst chooses from
    its own size statistics (broadcast only below
    ``spark.sql.autoBroadcastJoinThreshold``) and adaptive execution may
    switch to a broadcast, or to :func:`hash joins <prefer_hash_joins>`, from
    measured sizes.
    NULL keys never match.  In a left join their rows are spread over all
    tasks by the rest of the row, where a plain shuffle join would send them to
    a single one.  The dimension key column is dropped.
    """
    small = dim_rows is not None and estimated_bytes(dim, dim_rows) <= broadcast_max_bytes
    if small:
        dim = F.broadcast(dim)
    else:
        prefer_hash_joins(fact.sparkSession)
    if fact_key == dim_key:
        renamed = f"_dim_{dim_key}"
        dim = dim.withColumnRenamed(dim_key, renamed)
        dim_key = renamed
    match = fact[fact_key] == dim[dim_key]
    others = [fact[f.name] for f in fact.schema.fields if f.name != fact_key and "map" not in f.dataType.simpleString()]
    if how == "left" and others and not small:
        # A second join key: 0 wherever there is a key to match, and any number where there is none.
        spread = F.when(fact[fact_key].isNull(), F.xxhash64(*others)).otherwise(F.lit(0))
        match &= spread == F.when(dim[dim_key].isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return fact.join(dim, match, how).drop(dim_key)


def inner_lookup(fact, dim, fact_key, dim_key, dim_rows=None):
    """Add dimension columns and drop fact rows without a match."""
    return lookup_join(fact, dim, fact_key, dim_key, "inner", dim_rows)


def left_lookup(fact, dim, fact_key, dim_key, dim_rows=None):
    """Add dimension columns and keep every fact row."""
    return lookup_join(fact, dim, fact_key, dim_key, "left", dim_rows)


def left_join_using(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join on a column both sides share, leaving one key column."""
    return fact.join(dim, on=key, how="left")


def group_by_keys(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Column]) -> DataFrame:
    """Group by columns or aliased expressions; NULL is its own group."""
    return df.groupBy(*keys).agg(*measures)


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks when the input has fewer.

    An export stored as one large file or row group is scanned by one task,
    and everything row-wise after it would run on one core.  Only then are
    rows redistributed round-robin (default: the cluster's default
    parallelism); an input already split into enough partitions is returned
    unchanged, so large exports pay no extra shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
