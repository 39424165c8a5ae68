"""The transform (raw exports -> stage1, stage2, stage3) and the publish step.

The transform writes each stage as Parquet and reads it back for the next
one, so the raw exports are read and cleaned exactly once and every later
table is built from columnar files with pruning.  Row counts come from
observing the writes, not from extra count jobs.  Each table replaces its
directory, so a rerun after an interrupted run leaves exactly the tables
of one complete run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import audit
from tiffin.operators.relational import spread_rows
from tiffin.plans import cleaning, marts
from tiffin.plans.quality import rejected_rows
from tiffin.sinks import jdbc
from tiffin.sinks.contract import check_contract, conform_to_contract
from tiffin.sinks.parquet import parquet_scan, parquet_sink, table_path
from tiffin.settings import resolve_as_of
from tiffin.tables import CATALOGUES, CONTRACTS, LAYERS, PUBLISH_MANIFEST
from tiffin.sources.raw import RawInputs

log = logging.getLogger("tiffin")

REPORT_SCHEMA = "layer string, table string, rows bigint"


def clean_all(raw: RawInputs, as_of) -> dict[str, DataFrame]:
    """The five cleaned tables as lazy plans."""
    return {
        "food": cleaning.clean_food(raw.food),
        "restaurant": cleaning.clean_restaurant(raw.restaurant),
        "menu": cleaning.clean_menu(raw.menu),
        "users": cleaning.clean_users(raw.users),
        "orders": cleaning.clean_orders(spread_rows(raw.orders), as_of),
    }


def masters(cleaned: Mapping[str, DataFrame], rows: Mapping[str, int] | None = None) -> dict[str, DataFrame]:
    """The three stage2 tables; known dimension sizes allow broadcast joins."""
    rows = rows or {}
    orders_users = marts.orders_users_master(cleaned["orders"], cleaned["users"], rows.get("users"))
    return {
        "menu_restaurant_master": marts.menu_restaurant_master(
            cleaned["menu"], cleaned["food"], cleaned["restaurant"], rows.get("food"), rows.get("restaurant")
        ),
        "orders_users_master": orders_users,
        "complete_master_table": marts.complete_master_table(orders_users, cleaned["restaurant"], rows.get("restaurant")),
    }


def summaries(cleaned: Mapping[str, DataFrame], rows: Mapping[str, int] | None = None) -> dict[str, DataFrame]:
    """The five stage3 tables, built from the cleaned tables (never the masters)."""
    rows = rows or {}
    return {
        "restaurant_menu_summary": marts.restaurant_menu_summary(cleaned["menu"]),
        "food_metadata": marts.food_metadata(cleaned["food"]),
        "restaurant_metadata": marts.restaurant_metadata(cleaned["restaurant"]),
        "user_behavior_summary": marts.user_behavior_summary(cleaned["orders"], cleaned["users"], rows.get("users")),
        "city_restaurant_summary": marts.city_restaurant_summary(cleaned["restaurant"]),
    }


def write_layer(tables: Mapping[str, DataFrame], root: str, layer: str, concurrent: bool = True) -> dict[str, int]:
    """Write each table to ``root/layer/<table>``; return rows per table.

    The tables of one layer do not depend on each other, so their write jobs
    are submitted together and Spark runs them side by side: small tables
    no longer leave most of the cluster idle while they finish.  Any failed
    write is raised once all writes have ended.
    """
    if not concurrent or len(tables) < 2:
        return {name: parquet_sink(df, root, layer, name) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=len(tables), thread_name_prefix=f"write-{layer}") as pool:
        futures = {name: pool.submit(parquet_sink, df, root, layer, name) for name, df in tables.items()}
    return {name: future.result() for name, future in futures.items()}


def write_masters(spark: SparkSession, cleaned: Mapping[str, DataFrame], root: str,
                  cleaned_rows: Mapping[str, int] | None = None) -> dict[str, int]:
    """Write ``stage2``; return rows per table.

    The complete master is built from the stored order-user master, so order
    lines are joined to users once.
    """
    tables = masters(cleaned, cleaned_rows)
    del tables["complete_master_table"]
    rows = write_layer(tables, root, "stage2")
    complete = marts.complete_master_table(parquet_scan(spark, root, "stage2", "orders_users_master"),
                                           cleaned["restaurant"], (cleaned_rows or {}).get("restaurant"))
    return rows | write_layer({"complete_master_table": complete}, root, "stage2")


def join_audits(cleaned: Mapping[str, DataFrame], joined_rows: Mapping[str, int],
                cleaned_rows: Mapping[str, int] | None = None) -> tuple[list, list]:
    """Row counts of cleaned inputs and joins, and distinct keys of the order joins."""
    if cleaned_rows is None:
        cleaned_rows = {r["table"]: r["rows"] for r in audit.row_count_audit(dict(cleaned)).collect()}
    counts = [(t, int(n)) for t, n in {**cleaned_rows, **joined_rows}.items()]
    keys = audit.key_cardinality_audit([
        ("orders", "user_id", cleaned["orders"]),
        ("users", "user_id", cleaned["users"]),
        ("orders", "r_id", cleaned["orders"]),
        ("restaurant", "id", cleaned["restaurant"]),
    ]).collect()
    for table, rows in counts:
        log.info("rows %s: %d", table, rows)
    for r in keys:
        log.info("distinct %s.%s: %d", r["table"], r["column"], r["distinct_keys"])
    return counts, [tuple(r) for r in keys]


def _report(spark: SparkSession, entries: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(entries, REPORT_SCHEMA)


def run_stage1(spark: SparkSession, raw_root: str, output_root: str, as_of=None) -> DataFrame:
    """Clean the five exports and write ``stage1``; returns (table, rows)."""
    rows = write_layer(clean_all(RawInputs(spark, raw_root), resolve_as_of(spark, as_of)), output_root, "stage1")
    return spark.createDataFrame(list(rows.items()), "table string, rows bigint")


def run_stage2(spark: SparkSession, cleaned: Mapping[str, DataFrame], output_root: str,
               cleaned_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Join the cleaned tables into the masters and write ``stage2``; returns (table, rows).

    The audits (row counts and distinct join keys) are logged.
    """
    rows = write_masters(spark, cleaned, output_root, cleaned_rows)
    join_audits(cleaned, rows, cleaned_rows)
    return spark.createDataFrame(list(rows.items()), "table string, rows bigint")


def run_stage3(spark: SparkSession, cleaned: Mapping[str, DataFrame], output_root: str,
               cleaned_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Derive the lookup and summary tables and write ``stage3``; returns (table, rows)."""
    rows = write_layer(summaries(cleaned, cleaned_rows), output_root, "stage3")
    return spark.createDataFrame(list(rows.items()), "table string, rows bigint")


def read_layer(spark: SparkSession, root: str, layer: str) -> dict[str, DataFrame]:
    return {name: parquet_scan(spark, root, layer, name) for name in LAYERS[layer]}


def run_transform(spark: SparkSession, raw_root: str, output_root: str, as_of=None,
                  stored_as: str | None = None) -> DataFrame:
    """All thirteen tables; returns (layer, table, rows), thirteen rows.

    ``stored_as`` is the exports' format: parquet, csv or zip (default: the
    session's setting).  All five are opened before anything is written, so a
    run that lacks one leaves an earlier run's tables as they were.

    stage2 and stage3 read ``stage1`` back from Parquet, so the exports are
    cleaned once.  The stage1 counts bound the dimension sizes, which decide
    whether a dimension is broadcast.
    """
    as_of = resolve_as_of(spark, as_of)
    stage1_rows = write_layer(clean_all(RawInputs(spark, raw_root, stored_as), as_of), output_root, "stage1")
    cleaned = read_layer(spark, output_root, "stage1")
    stage2_rows = write_masters(spark, cleaned, output_root, stage1_rows)
    join_audits(cleaned, stage2_rows, stage1_rows)
    stage3_rows = write_layer(summaries(cleaned, stage1_rows), output_root, "stage3")
    entries = [("stage1", t, n) for t, n in stage1_rows.items()]
    entries += [("stage2", t, n) for t, n in stage2_rows.items()]
    entries += [("stage3", t, n) for t, n in stage3_rows.items()]
    return _report(spark, entries)


def stored_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """(layer, table, rows) of the thirteen stored tables, counted from the files."""
    parts = [
        parquet_scan(spark, output_root, layer, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table"), "rows")
        for layer, names in LAYERS.items() for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ publish
@dataclass(frozen=True)
class PublishOutcome:
    table: str
    mode: str
    status: str
    rows: int | None


def publish_tables(spark: SparkSession, root: str, target, manifest=PUBLISH_MANIFEST) -> DataFrame:
    """Load each manifest entry into ``target``; returns (table, mode, status, rows).

    Each entry is conformed to its declared columns, and declared tables that
    the database lacks are created with their keys.  Before a table is
    replaced its keys and text limits are checked, so a bad batch never
    empties a good table.  A missing stored table is reported as
    ``missing``; any failure is ``failed`` and later entries still load.
    """
    outcomes: list[PublishOutcome] = []
    for table, layer, mode in manifest:
        try:
            df = parquet_scan(spark, root, layer, table)
        except AnalysisException:
            log.warning("no stored table %s", table_path(root, layer, table))
            outcomes.append(PublishOutcome(table, mode, "missing", None))
            continue
        try:
            if table in CONTRACTS:
                df = conform_to_contract(df, table)
            if mode == "overwrite" and table in CONTRACTS:
                bad = check_contract(df, table).where(F.col("violations") > 0).collect()
                if bad:
                    raise ValueError(f"{table} breaks its contract: {[tuple(r) for r in bad]}")
            obs = Observation(f"publish_{table}")
            counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            if table in CONTRACTS:
                jdbc.create_if_missing(spark, target, table)
            if mode == "append":
                jdbc.jdbc_append(counted, target, table)
            else:
                jdbc.jdbc_overwrite(counted, target, table)
            outcomes.append(PublishOutcome(table, mode, "loaded", int(obs.get["rows"])))
        except Exception as exc:
            log.warning("loading %s failed: %s", table, exc)
            outcomes.append(PublishOutcome(table, mode, "failed", None))
    return spark.createDataFrame(
        [(o.table, o.mode, o.status, o.rows) for o in outcomes], "table string, mode string, status string, rows bigint"
    )


def write_quarantine(raw: RawInputs, output_root: str) -> dict[str, int]:
    """Write every raw catalogue row that cleaning discards, in full, with its reason.

    Stored beside the cleaned tables as ``quarantine/<table>``.
    """
    return {short: parquet_sink(rejected_rows(raw[name], short), output_root, "quarantine", short)
            for short, name in CATALOGUES.items()}


# ----------------------------------------------------------------- SQL
# Reference SQL for DuckDB over the raw tables: the row counts each stage
# writes, the contract violations and the declared layout of the master.
def _counts_sql(layer_col: bool, names_sql: list[tuple[str, str, str]]) -> str:
    parts = []
    for layer, table, from_sql in names_sql:
        prefix = f"'{layer}' AS layer, " if layer_col else ""
        parts.append(f"SELECT {prefix}'{table}' AS \"table\", count(*) AS rows FROM {from_sql}")
    return "\nUNION ALL\n".join(parts)


_STAGE1_COUNTS = [("stage1", t, t) for t in ("food", "restaurant", "menu", "users", "orders")]
_STAGE2_COUNTS = [
    ("stage2", "menu_restaurant_master",
     "menu m JOIN food f ON m.f_id = f.f_id JOIN restaurant r ON m.r_id = r.id"),
    ("stage2", "orders_users_master", "orders"),
    ("stage2", "complete_master_table", "complete_master"),
]
_STAGE3_COUNTS = [
    ("stage3", "restaurant_menu_summary", "(SELECT DISTINCT r_id FROM menu)"),
    ("stage3", "food_metadata", "food"),
    ("stage3", "restaurant_metadata", "restaurant"),
    ("stage3", "user_behavior_summary", "(SELECT DISTINCT user_id FROM orders)"),
    ("stage3", "city_restaurant_summary", "(SELECT DISTINCT city FROM restaurant)"),
]

TRANSFORM_RUN_SQL = marts.MASTER_CTES + "\n" + _counts_sql(True, _STAGE1_COUNTS + _STAGE2_COUNTS + _STAGE3_COUNTS)
STAGE1_CLEAN_RUN_SQL = marts.MASTER_CTES + "\n" + _counts_sql(False, _STAGE1_COUNTS)
STAGE2_MASTER_RUN_SQL = marts.MASTER_CTES + "\n" + _counts_sql(False, _STAGE2_COUNTS)
STAGE3_SUMMARY_RUN_SQL = marts.MASTER_CTES + "\n" + _counts_sql(False, _STAGE3_COUNTS)
PARQUET_STAGE_ROUNDTRIP_SQL = cleaning.CLEAN_ORDERS_SQL

CONFORM_COMPLETE_MASTER_SQL = marts.MASTER_CTES + """
SELECT *, CAST(NULL AS VARCHAR) AS menu_id, CAST(NULL AS VARCHAR) AS f_id, CAST(NULL AS VARCHAR) AS menu_cuisine,
       CAST(NULL AS DOUBLE) AS price, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS veg_or_non_veg
FROM complete_master
"""


def _contract_rules_sql() -> str:
    sources = {
        "food_metadata": "food",
        "restaurant_metadata": "restaurant",
        "restaurant_menu_summary": "(SELECT DISTINCT r_id FROM menu)",
        "city_restaurant_summary": "(SELECT DISTINCT city FROM restaurant)",
        "menu_restaurant_master": "(" + marts.MENU_RESTAURANT_MASTER_SQL.replace(cleaning.CLEANED_CTES, "") + ")",
        "orders_users_master": "(" + marts.ORDERS_USERS_MASTER_SELECT + ")",
        "complete_master_table": "(SELECT *, CAST(NULL AS VARCHAR) AS menu_id, CAST(NULL AS VARCHAR) AS f_id,"
                                 " CAST(NULL AS VARCHAR) AS veg_or_non_veg FROM complete_master)",
    }
    key_of = {"food_metadata": "f_id", "restaurant_metadata": "id", "restaurant_menu_summary": "r_id",
              "city_restaurant_summary": "city"}
    parts = []
    for table, src in sources.items():
        contract = CONTRACTS[table]
        if contract.primary_key:
            k = key_of[table]
            parts.append(f"SELECT '{table}' AS \"table\", 'null_key' AS rule, '{k}' AS \"column\", "
                         f"count(*) FILTER (WHERE {k} IS NULL) AS violations FROM {src}")
            parts.append(f"SELECT '{table}', 'duplicate_key', '{k}', count({k}) - count(DISTINCT {k}) FROM {src}")
        for column, limit in contract.max_lengths.items():
            parts.append(f"SELECT '{table}', 'max_length_{limit}', '{column}', "
                         f"count(*) FILTER (WHERE length({column}) > {limit}) FROM {src}")
    return "\nUNION ALL\n".join(parts)


CONTRACT_CHECK_SQL = marts.MASTER_CTES + "\n" + _contract_rules_sql()
