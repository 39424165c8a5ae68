"""Lookups of fact rows whose key is mostly missing."""

import pytest
from pyspark.sql import functions as F

from tiffin.operators.relational import SCAN_BYTES_CONF, TASK_BYTES_CONF, inner_lookup, left_lookup
from tiffin.sources.raw import RawInputs

PLAIN_JOINS = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture()
def shuffle_joins(spark):
    before = {name: spark.conf.get(name) for name in PLAIN_JOINS}
    for name, value in PLAIN_JOINS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("key", ["r_id", "id"])
def test_rows_without_a_key_are_spread_over_all_tasks(spark, shuffle_joins, key):
    fact = spark.range(8000).select(F.when(F.col("id") % 4 == 0, F.col("id") % 50).alias(key), F.col("id").alias("line"))
    dim = spark.createDataFrame([(i, f"name {i}") for i in range(40)] + [(None, "nobody")], "id bigint, name string")
    joined = left_lookup(fact, dim, key, "id")
    assert joined.columns == [key, "line", "name"]
    found = {r["line"]: r["name"] for r in joined.collect()}
    assert found == {i: f"name {i % 50}" if i % 4 == 0 and i % 50 < 40 else None for i in range(8000)}
    parts = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) == 8 and max(parts) < 2 * 8000 / 8
    assert inner_lookup(fact, dim, key, "id").count() == sum(name is not None for name in found.values())


def test_rows_of_a_frequent_key_are_not_sorted(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(9000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50).alias("key"), "id")
        dim = spark.range(40).select(F.col("id").alias("key"), F.concat(F.lit("name "), "id").alias("name"))
        joined = left_lookup(fact, dim, "key", "key")
        assert joined.where("name = 'name 7'").count() == 6000 + 60
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan.split("Initial Plan")[0] and "Sort [" not in plan.split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tasks_take_in_less_unless_the_session_has_its_own_size(spark, scratch_dir):
    before = spark.conf.get(TASK_BYTES_CONF)
    try:
        for own, want in ((None, "16m"), ("64m", "64m"), ("5m", "5m")):
            spark.conf.unset(TASK_BYTES_CONF)
            if own:
                spark.conf.set(TASK_BYTES_CONF, own)
            RawInputs(spark, scratch_dir)
            assert spark.conf.get(TASK_BYTES_CONF) == want
    finally:
        spark.conf.set(TASK_BYTES_CONF, before)


def test_tasks_scan_less_of_a_file_unless_the_session_has_its_own_size(spark, scratch_dir):
    before = spark.conf.get(SCAN_BYTES_CONF)
    try:
        for own, want in ((None, "32m"), ("128m", "128m"), ("5m", "5m")):
            spark.conf.unset(SCAN_BYTES_CONF)
            if own:
                spark.conf.set(SCAN_BYTES_CONF, own)
            RawInputs(spark, scratch_dir)
            assert spark.conf.get(SCAN_BYTES_CONF) == want
    finally:
        spark.conf.set(SCAN_BYTES_CONF, before)
