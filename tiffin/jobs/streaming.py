"""Streaming jobs of ``(spark, root)``: the order export read as a stream.

Each job runs its query until all available input is processed
(``availableNow``), then returns the result table read back.  Run folders,
checkpoints included, live below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs.common import Cleaned
from tiffin.settings import new_run_folder, resolve_as_of
from tiffin.streaming import orders as S


def raw_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """The raw order export(s) of ``root`` (``raw_orders*.parquet``) as a stream."""
    return S.order_stream(spark, f"{root.rstrip('/')}/raw_orders*.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def streaming_order_cleaning(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Cleaned order rows (with serial_no) appended to stage1/orders by a stream."""
    run = new_run_folder(spark, "stream-clean")
    cleaned = S.cleaned_order_stream(raw_order_stream(spark, root), resolve_as_of(spark, as_of))
    _run(S.append_to_table(cleaned, f"{run}/stage1/orders", f"{run}/_checkpoints/clean"))
    return spark.read.parquet(f"{run}/stage1/orders")


def streaming_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of each serial_no in the order stream."""
    run = new_run_folder(spark, "stream-dedup")
    deduped = S.drop_redeliveries(raw_order_stream(spark, root))
    _run(S.append_to_table(deduped, f"{run}/orders_first_arrival", f"{run}/_checkpoints/dedup"))
    return spark.read.parquet(f"{run}/orders_first_arrival")


def _kept_current(results: DataFrame, keys: list[str], run: str) -> DataFrame:
    """Run a streaming aggregate over all input and read back its results."""
    _run(S.write_keyed_updates(results, keys, f"{run}/results", f"{run}/_checkpoints/results"))
    current = S.latest_per_key(results.sparkSession, f"{run}/results", keys)
    return results.sparkSession.createDataFrame([], results.schema) if current is None else current


def streaming_restaurant_running_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-restaurant lines and revenue kept current by a stream."""
    cleaned = S.cleaned_order_stream(raw_order_stream(spark, root), resolve_as_of(spark, as_of))
    return _kept_current(S.restaurant_running_totals(cleaned), ["r_id"], new_run_folder(spark, "stream-restaurant"))


def streaming_daily_revenue(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-date lines and revenue kept current by a stream, late rows included."""
    cleaned = S.cleaned_order_stream(raw_order_stream(spark, root), resolve_as_of(spark, as_of))
    return _kept_current(S.daily_revenue(cleaned), ["order_date"], new_run_folder(spark, "stream-daily"))


def streaming_daily_revenue_with_watermark(spark: SparkSession, root: str, as_of=None,
                                           lateness_days: int = 7) -> DataFrame:
    """Closed days' revenue per city; rows later than the allowed lateness are dropped."""
    run = new_run_folder(spark, "stream-watermark")
    as_of = resolve_as_of(spark, as_of)
    cleaned = S.cleaned_order_stream(S.dated_lines(raw_order_stream(spark, root)), as_of)
    # Stored once, so that the batches don't each clean the restaurants again.
    Cleaned(spark, root, as_of).restaurant_columns("city").write.parquet(f"{run}/cities")
    located = S.with_city(cleaned, spark.read.parquet(f"{run}/cities"))
    _run(S.daily_city_revenue_closing(located, f"{run}/daily_city", f"{run}/_checkpoints/daily_city", lateness_days))
    return S.closed_days(spark, f"{run}/daily_city")
