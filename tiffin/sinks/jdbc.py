"""Publishing tables to a relational database through Spark's JDBC source.

One :class:`JdbcTarget` (URL and connection properties) is used for both the
table definitions and the rows.  Writes run one connection per partition;
``num_partitions`` caps concurrent connections and ``batch_size`` sets rows
per insert batch.  A JDBC write commits per partition, so a failed write can
leave part of a table; the publish step therefore checks a table's contract
before it replaces the target.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.tables import CONTRACTS, TableContract


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int | None = None
    batch_size: int = 10_000
    arrays_as_json: bool = False

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "batchsize": str(self.batch_size), **self.properties}
        if self.num_partitions:
            opts["numPartitions"] = str(self.num_partitions)
        return opts


def _column_types(contract: TableContract | None) -> str | None:
    if contract is None:
        return None
    # Spark parses this option, so it takes Spark's types; text limits carry over, arrays keep the default.
    return ", ".join(
        f"{name} {db if db.startswith('VARCHAR') else kind}" for name, kind, db in contract.columns if not db.endswith("[]")
    )


def _prepare(df: DataFrame, target: JdbcTarget) -> DataFrame:
    """Arrays become JSON text for databases without array columns."""
    if not target.arrays_as_json:
        return df
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def execute_statement(spark: SparkSession, target: JdbcTarget, statement: str) -> None:
    """Run one SQL statement on the target (as the session's init statement of a probe read)."""
    (
        spark.read.format("jdbc")
        .options(**target.options())
        .option("query", "SELECT 1 AS ok")
        .option("sessionInitStatement", statement)
        .load()
        .collect()
    )


def create_declared_table(spark: SparkSession, target: JdbcTarget, contract: TableContract | str,
                          portable: bool = False) -> None:
    """Create a declared table with its column types and primary key."""
    contract = CONTRACTS[contract] if isinstance(contract, str) else contract
    execute_statement(spark, target, contract.ddl(portable=portable))


def create_if_missing(spark: SparkSession, target: JdbcTarget, table: str) -> bool:
    """Create the declared ``table`` unless the database has it; returns whether it was created.

    If the database can't be reached, creating it fails too and that error is raised.
    """
    try:
        jdbc_read(spark, target, table)
    except Exception:
        create_declared_table(spark, target, table)
        return True
    return False


def jdbc_append(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Add rows to ``table``, creating it when missing.  A rerun adds another copy."""
    writer = _prepare(df, target).write.format("jdbc").options(**target.options()).option("dbtable", table)
    types = _column_types(CONTRACTS.get(table))
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.mode("append").save()


def jdbc_overwrite(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Replace the rows of ``table`` by truncating it, keeping its definition and key."""
    (
        _prepare(df, target).write.format("jdbc").options(**target.options())
        .option("dbtable", table).option("truncate", "true").mode("overwrite").save()
    )


def jdbc_read(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    return spark.read.format("jdbc").options(**target.options()).option("dbtable", table).load()
