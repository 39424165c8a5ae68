"""Jobs that write stage tables, each of ``(spark, root)``.

Output goes to ``output_root`` where a job takes one and it is given (a rerun
then replaces the earlier run's tables), else to a fresh run folder below the
session's shared work folder (``tiffin.workDir`` or ``spark.checkpoint.dir``).
The returned DataFrame reports or reads back what was written.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs.common import Cleaned
from tiffin.plans import marts, pipeline, release
from tiffin.settings import new_run_folder, resolve_as_of
from tiffin.sinks.contract import check_contracts, conform_to_contract
from tiffin.sinks.parquet import parquet_scan, parquet_sink
from tiffin.sources.raw import RawInputs
from tiffin.tables import CATALOGUES


def transform_run(spark: SparkSession, root: str, as_of=None, output_root: str | None = None) -> DataFrame:
    """Run the whole transform; (layer, table, rows)."""
    return pipeline.run_transform(spark, root, output_root or new_run_folder(spark, "transform"), as_of)


def stage1_clean_run(spark: SparkSession, root: str, as_of=None, output_root: str | None = None) -> DataFrame:
    """Write the five cleaned tables; (table, rows)."""
    return pipeline.run_stage1(spark, root, output_root or new_run_folder(spark, "stage1"), as_of)


def _cleaned_once(spark: SparkSession, root: str, as_of, out: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Clean the exports once into ``out/stage1`` and read them back, with their row counts.

    Each later table then reads columnar files instead of re-running the
    deduplication, and the counts bound which dimensions may be broadcast.
    """
    rows = pipeline.write_layer(pipeline.clean_all(RawInputs(spark, root), resolve_as_of(spark, as_of)), out, "stage1")
    return pipeline.read_layer(spark, out, "stage1"), rows


def stage2_master_run(spark: SparkSession, root: str, as_of=None, output_root: str | None = None) -> DataFrame:
    """Write the three master tables (audits logged); (table, rows)."""
    out = output_root or new_run_folder(spark, "stage2")
    cleaned, rows = _cleaned_once(spark, root, as_of, out)
    return pipeline.run_stage2(spark, cleaned, out, rows)


def stage3_summary_run(spark: SparkSession, root: str, as_of=None, output_root: str | None = None) -> DataFrame:
    """Write the five lookup and summary tables; (table, rows)."""
    out = output_root or new_run_folder(spark, "stage3")
    cleaned, rows = _cleaned_once(spark, root, as_of, out)
    return pipeline.run_stage3(spark, cleaned, out, rows)


def parquet_stage_roundtrip(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Store cleaned orders as stage1/orders (twice, replacing) and read them back."""
    out = new_run_folder(spark, "roundtrip")
    orders = Cleaned(spark, root, as_of, spread_orders=True).orders
    parquet_sink(orders, out, "stage1", "orders")
    parquet_sink(orders, out, "stage1", "orders")
    return parquet_scan(spark, out, "stage1", "orders")


def rejected_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write discarded raw catalogue rows beside the cleaned tables; read back (table, serial_no, reason)."""
    out = new_run_folder(spark, "quarantine")
    pipeline.write_quarantine(RawInputs(spark, root), out)
    parts = [parquet_scan(spark, out, "quarantine", t).select(F.lit(t).alias("table"), "serial_no", "reason")
             for t in CATALOGUES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _published(c: Cleaned) -> dict[str, DataFrame]:
    orders_users = marts.orders_users_master(c.orders, c.users)
    return {
        "food_metadata": marts.food_metadata(c.food),
        "restaurant_metadata": marts.restaurant_metadata(c.restaurant),
        "restaurant_menu_summary": marts.restaurant_menu_summary(c.menu),
        "city_restaurant_summary": marts.city_restaurant_summary(c.restaurant),
        "menu_restaurant_master": marts.menu_restaurant_master(c.menu, c.food, c.restaurant),
        "orders_users_master": orders_users,
        "complete_master_table": marts.complete_master_table(orders_users, c.restaurant),
    }


def contract_check(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Key and text-length violations of the published tables; (table, rule, column, violations)."""
    return check_contracts(_published(Cleaned(spark, root, as_of)))


def conform_complete_master(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The complete master in its declared 27-column database layout."""
    c = Cleaned(spark, root, as_of, spread_orders=True)
    master = marts.complete_master_table(marts.orders_users_master(c.orders, c.users), c.restaurant)
    return conform_to_contract(master, "complete_master_table")


def anonymised_order_release(spark: SparkSession, root: str, as_of=None, secret: str | None = None,
                             k: int = 5) -> DataFrame:
    """Order lines without personal data; profiles of fewer than ``k`` users are hidden.

    Without a ``secret`` a random one is used and forgotten, so the user keys
    of two releases can't be matched.
    """
    c = Cleaned(spark, root, as_of, spread_orders=True)
    return release.anonymised_order_release(c.orders, c.users, c.restaurant_columns("name", "city", "cuisine"),
                                            secret or secrets.token_hex(32), k)
