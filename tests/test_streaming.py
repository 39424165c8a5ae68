"""Streaming jobs in several batches with a stop and restart equal the batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tiffin.jobs import streaming as jobs
from tiffin.plans import cleaning
from tiffin.sources.raw import read_raw
from tiffin.streaming import orders as S

AS_OF = dt.date(2021, 1, 1)


def _split_export(spark, data_dir, tmp_path, pieces=4):
    raw = read_raw(spark, os.path.join(data_dir, "odd"), "raw_orders")
    src = str(tmp_path / "incoming")
    bounds = raw.agg(F.min("serial_no"), F.max("serial_no")).first()
    step = (bounds[1] - bounds[0]) // pieces + 1
    for i in range(pieces):
        lo = bounds[0] + i * step
        part = raw.where((F.col("serial_no") >= lo) & (F.col("serial_no") < lo + step))
        part.coalesce(1).write.parquet(f"{src}/piece{i}")
    return raw, src


def _run_in_two_goes(start_query):
    first = start_query({"processingTime": "1 second"})
    first.processAllAvailable()
    first.stop()
    second = start_query({"availableNow": True})
    second.awaitTermination()


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaning_stream_survives_restart(spark, data_dir, tmp_path):
    raw, src = _split_export(spark, data_dir, tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start(trigger):
        stream = S.cleaned_order_stream(S.order_stream(spark, f"{src}/*", max_files_per_trigger=1), AS_OF)
        return S.append_to_table(stream, out, ckpt, trigger)

    _run_in_two_goes(start)
    got = spark.read.parquet(out)
    assert _bag(got) == _bag(cleaning.clean_order_columns(raw, AS_OF, keep_serial_no=True))


def test_dedup_and_totals_streams(spark, data_dir, tmp_path):
    raw, src = _split_export(spark, data_dir, tmp_path)
    dedup_out, totals_out = str(tmp_path / "dedup"), str(tmp_path / "totals")

    def start_dedup(trigger):
        stream = S.drop_redeliveries(S.order_stream(spark, f"{src}/*", max_files_per_trigger=1))
        return S.append_to_table(stream, dedup_out, str(tmp_path / "c1"), trigger)

    def start_totals(trigger):
        stream = S.cleaned_order_stream(S.order_stream(spark, f"{src}/*", max_files_per_trigger=1), AS_OF)
        return S.write_keyed_updates(S.restaurant_running_totals(stream), ["r_id"], totals_out,
                                     str(tmp_path / "c2"), trigger)

    _run_in_two_goes(start_dedup)
    _run_in_two_goes(start_totals)
    assert _bag(spark.read.parquet(dedup_out)) == _bag(raw.distinct())
    expected = cleaning.clean_orders(raw, AS_OF).groupBy("r_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").cast("bigint").alias("total_amount"))
    assert _bag(S.latest_per_key(spark, totals_out, ["r_id"])) == _bag(expected)


def test_snapshots_replace_older_changes(spark, data_dir, tmp_path):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"), "raw_orders")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    raw.repartition(7).write.parquet(source)
    totals = S.restaurant_running_totals(S.cleaned_order_stream(S.order_stream(spark, source, None, 1), AS_OF))
    S.write_keyed_updates(totals, ["r_id"], out, str(tmp_path / "c"), snapshot_every=3).awaitTermination()
    kept = spark.read.parquet(f"{out}/snapshots").select("batch_id").distinct().collect()
    assert {r[0] for r in kept} == {2, 5}
    expected = cleaning.clean_orders(raw, AS_OF).groupBy("r_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").cast("bigint").alias("total_amount"))
    assert _bag(S.latest_per_key(spark, out, ["r_id"])) == _bag(expected)
    # Changes that the snapshot covers are no longer read: blank them and the result stays.
    spark.read.parquet(f"{out}/changes").where("batch_id = 0").limit(0).write.mode("overwrite").parquet(
        f"{out}/changes/batch_id=0")
    assert _bag(S.latest_per_key(spark, out, ["r_id"])) == _bag(expected)


def test_empty_export_gives_empty_totals(spark, data_dir, tmp_path):
    read_raw(spark, os.path.join(data_dir, "sf0.001"), "raw_orders").limit(0).write.parquet(f"{tmp_path}/raw_orders.parquet")
    totals = jobs.streaming_restaurant_running_totals(spark, str(tmp_path))
    assert totals.columns == ["r_id", "order_lines", "total_amount"] and totals.count() == 0
