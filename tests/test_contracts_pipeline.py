"""Database contracts, the quarantine writer, row spreading and the command line."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tiffin.operators.relational import spread_rows
from tiffin.plans import pipeline
from tiffin.sinks.contract import check_contract, conform_to_contract
from tiffin.sources.raw import RawInputs
from tiffin.tables import CONTRACTS


def test_check_contract_counts_each_rule(spark):
    # Made-up lookup rows: a NULL key, a key twice, an overlong flag.
    df = spark.createDataFrame(
        [(None, "a", "VEG"), ("f1", "b", "VEG"), ("f1", "c", "NON-VEG"), ("f2", "d", "X" * 21)],
        "f_id string, item string, veg_or_non_veg string",
    )
    got = {(r["rule"], r["column"]): r["violations"] for r in check_contract(df, "food_metadata").collect()}
    assert got == {("null_key", "f_id"): 1, ("duplicate_key", "f_id"): 1, ("max_length_50", "f_id"): 0,
                   ("max_length_20", "veg_or_non_veg"): 1}


def test_conform_pads_orders_and_casts(spark):
    df = spark.createDataFrame([("12", "x", 5)], "rating_count string, city string, extra int")
    out = conform_to_contract(df, "restaurant_metadata")
    assert out.columns == CONTRACTS["restaurant_metadata"].column_names
    row = out.first()
    assert row["rating_count"] == 12 and row["city"] == "x" and row["id"] is None
    bad = conform_to_contract(spark.createDataFrame([("n/a",)], "rating_count string"), "restaurant_metadata")
    assert bad.first()["rating_count"] is None


def test_spread_rows_keeps_every_row(spark, data_dir):
    raw = RawInputs(spark, os.path.join(data_dir, "sf0.001")).orders
    spread = spread_rows(raw, 6)
    assert spread.rdd.getNumPartitions() >= 6
    assert spread.count() == raw.count()
    assert spread.agg(F.sum("serial_no")).first()[0] == raw.agg(F.sum("serial_no")).first()[0]
    assert spread_rows(spread, 2) is spread


def test_command_line_transform(data_dir, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run(
        [sys.executable, "-m", "tiffin", "transform", os.path.join(data_dir, "sf0.001"), str(tmp_path / "out"),
         "--as-of", "2021-01-01"],
        capture_output=True, text=True, env=env, cwd=repo, timeout=600, check=True,
    )
    lines = [line.split("\t") for line in out.stdout.strip().splitlines()]
    assert len(lines) == 13
    assert {layer for layer, _, _ in lines} == {"stage1", "stage2", "stage3"}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lookup_broadcasts_only_within_the_size_bound(spark, capsys):
    from tiffin.operators.relational import estimated_bytes, lookup_join

    fact = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, name string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = lookup_join(fact, dim, "k", "k", dim_rows=2)
        big = lookup_join(fact, dim, "k", "k", dim_rows=10**9)
        assert "BroadcastHashJoin" in _plan(small, capsys)
        assert "BroadcastHashJoin" not in _plan(big, capsys)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect())) == [(1, 10, "a"), (2, 20, "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert estimated_bytes(dim, 1000) == 1000 * (16 + 8 + 48)


def test_publish_reports_each_entry_and_continues(spark, data_dir, tmp_path):
    from tiffin.sinks.jdbc import JdbcTarget
    from tiffin.tables import PUBLISH_MANIFEST

    out = str(tmp_path / "out")
    pipeline.run_transform(spark, os.path.join(data_dir, "sf0.001"), out)
    # A URL no JDBC driver accepts: every write fails before any connection is made.
    target = JdbcTarget("jdbc:unreachable-for-test:none")
    got = {r["table"]: (r["mode"], r["status"], r["rows"]) for r in pipeline.publish_tables(spark, out, target).collect()}
    assert set(got) == {t for t, _, _ in PUBLISH_MANIFEST}
    assert got["restaurant_performance"] == ("overwrite", "missing", None)
    assert got["menu_price_analysis"] == ("overwrite", "missing", None)
    assert got["complete_master_table"] == ("append", "failed", None)
    assert all(status == "failed" for t, (_, status, _) in got.items()
               if t not in ("restaurant_performance", "menu_price_analysis"))


def test_declared_column_types_are_spark_types(spark):
    from pyspark.sql.types import StructType

    from tiffin.sinks.jdbc import _column_types
    from tiffin.tables import CONTRACTS

    for contract in CONTRACTS.values():
        fields = StructType.fromDDL(_column_types(contract)).names
        assert fields == [name for name, _, db in contract.columns if not db.endswith("[]")]
