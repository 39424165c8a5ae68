"""Fitting tables to their declared database layout and checking its rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.tables import CONTRACTS, TableContract


def conform_to_contract(df: DataFrame, contract: TableContract | str) -> DataFrame:
    """Order, cast and NULL-pad ``df`` to the declared columns.

    Columns the data lacks become typed NULLs; a value that cannot take its
    declared type becomes NULL (``try_cast``) instead of failing the load.
    """
    contract = CONTRACTS[contract] if isinstance(contract, str) else contract
    present = set(df.columns)
    cols = []
    for name, spark_type, _ in contract.columns:
        if name in present:
            cols.append(F.col(name).try_cast(spark_type).alias(name))
        else:
            cols.append(F.lit(None).cast(spark_type).alias(name))
    return df.select(*cols)


def check_contract(df: DataFrame, contract: TableContract | str) -> DataFrame:
    """Violations per rule: NULL key, duplicate key, and text over its limit.

    Returns (table, rule, column, violations), one row per rule, zeros
    included.  All rules of a table are counted in one aggregation.
    """
    contract = CONTRACTS[contract] if isinstance(contract, str) else contract
    df = conform_to_contract(df, contract)
    rules: list[tuple[str, str, object]] = []
    if contract.primary_key:
        k = F.col(contract.primary_key)
        rules.append(("null_key", contract.primary_key, F.count_if(k.isNull())))
        rules.append(("duplicate_key", contract.primary_key, F.count(k) - F.count_distinct(k)))
    for column, limit in contract.max_lengths.items():
        rules.append((f"max_length_{limit}", column, F.count_if(F.length(F.col(column)) > limit)))
    wide = df.agg(*[measure.alias(f"v{i}") for i, (_, _, measure) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"), F.col(f"v{i}").cast("bigint").alias("violations"))
        for i, (rule, column, _) in enumerate(rules)
    ])).alias("r")
    return wide.select(stacked).select(F.lit(contract.name).alias("table"), "r.rule", "r.column", "r.violations")


def check_contracts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`check_contract` for several tables, as one result."""
    parts = [check_contract(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
