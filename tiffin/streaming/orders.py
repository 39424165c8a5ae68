"""Structured Streaming jobs over order exports as they arrive.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted on the same checkpoint resumes where it left off: the file sink
commits each micro-batch once (its metadata log lists only committed
files), and keyed results are written as one idempotent partition per
batch, so a replayed batch overwrites itself instead of adding rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.seen import first_arrivals
from tiffin.plans.cleaning import clean_order_columns
from tiffin.tables import raw_schema

SNAPSHOT_EVERY = 100  # batches between two snapshots of a keyed result


def order_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order export files under ``path`` as a stream, bound to the declared schema.

    Files are picked up in arrival (modification) order; each micro-batch
    takes up to ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(raw_schema("raw_orders"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def cleaned_order_stream(stream: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each row cleaned exactly as the batch cleaner does, ``serial_no`` kept."""
    return clean_order_columns(stream, as_of, keep_serial_no=True)


def append_to_table(df: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once commits."""
    return (
        df.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def drop_redeliveries(stream: DataFrame) -> DataFrame:
    """Keep the first arrival of each ``serial_no``; later copies are dropped, however late.

    The seen numbers live in the state store, across batches and restarts, as
    ranges: exports number their lines in sequence, so the state grows with
    the gaps between them and not with the lines.
    """
    return first_arrivals(stream, "serial_no")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the partition of one batch, replacing what an earlier try left there."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def _changelog_writer(keys: list[str], output_path: str, snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % snapshot_every == 0:
            current = latest_per_key(batch.sparkSession, output_path, keys)
            if current is not None:
                _write_batch(current, f"{output_path}/snapshots", batch_id - 1)
        _write_batch(batch, f"{output_path}/changes", batch_id)

    return write


def write_keyed_updates(df: DataFrame, keys: list[str], output_path: str, checkpoint: str,
                        trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Write the rows of a streaming aggregate that changed in each batch.

    Each batch lands in its own ``batch_id`` partition of ``changes`` and a
    replayed batch replaces it, so the changelog is the same however often
    the query restarts.  Every ``snapshot_every`` batches the values of all
    keys are stored in ``snapshots``, so that :func:`latest_per_key`, which
    reads the current result, never scans older changes.
    """
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(keys, output_path, snapshot_every))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_per_key(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame | None:
    """Current value of each key written by :func:`write_keyed_updates`; None before the first change.

    Reads the newest finished snapshot and the changes since.  A snapshot is
    finished once a later batch has been written.
    """
    log = _read_if_present(spark, f"{output_path}/changes")
    if log is None:
        return None
    snapshots = _read_if_present(spark, f"{output_path}/snapshots")
    if snapshots is not None:
        newest = log.agg(F.max("batch_id")).first()[0]
        upto = snapshots.where(F.col("batch_id") < newest).agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = snapshots.where(F.col("batch_id") == upto).unionByName(log.where(F.col("batch_id") > upto))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def restaurant_running_totals(cleaned: DataFrame) -> DataFrame:
    """Order lines and cleaned revenue per ``r_id`` (NULL a group), kept current."""
    return cleaned.groupBy("r_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").cast("bigint").alias("total_amount")
    )


def daily_revenue(cleaned: DataFrame) -> DataFrame:
    """Order lines and revenue per order date; late rows update their own date."""
    return cleaned.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").cast("bigint").alias("total_amount")
    )


def with_city(cleaned: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Attach each order line's city (stream-static join; unknown restaurants in ``Unknown City``)."""
    cities = restaurant.select(F.col("id").alias("r_id"), F.col("city").alias("_city"))
    return cleaned.join(cities, "r_id", "left").select(
        "order_date", F.coalesce(F.col("_city"), F.lit("Unknown City")).alias("city"), "sales_amount"
    )


def dated_lines(stream: DataFrame) -> DataFrame:
    """Raw order lines that carry a date text.

    Lines without one are stamped with the run date when cleaned; in a
    watermarked stream that date would close all earlier days at once.
    """
    return stream.where(F.trim("order_date") != "")


def daily_city_revenue_closing(stream_with_city: DataFrame, output_path: str, checkpoint: str,
                               lateness_days: int = 7, trigger: dict | None = None) -> StreamingQuery:
    """Daily revenue per city, each (day, city) written once, when the day closes.

    A day closes when the latest order date seen is more than
    ``lateness_days`` past it.  Rows for closed days are dropped from the
    second batch after the closing on; until then Spark may still count a
    very late row for a day and city that had none.  Give it lines that
    passed :func:`dated_lines`; dates that can't be read are left out.
    """
    daily = (
        stream_with_city.where(F.col("order_date").isNotNull())
        .withColumn("day", F.col("order_date").cast("timestamp"))
        .withWatermark("day", f"{lateness_days} days")
        .groupBy("day", "city")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").cast("bigint").alias("total_amount"))
        .select(F.col("day").cast("date").alias("order_date"), "city", "order_lines", "total_amount")
    )
    return append_to_table(daily, output_path, checkpoint, trigger)


def closed_days(spark: SparkSession, output_path: str) -> DataFrame:
    """Days written by :func:`daily_city_revenue_closing`."""
    try:
        return spark.read.parquet(output_path)
    except AnalysisException:
        return spark.createDataFrame([], "order_date date, city string, order_lines bigint, total_amount bigint")


# ----------------------------------------------------------------- SQL
# Reference SQL for DuckDB: the batch results each stream must converge to.
_CLEAN_ORDER_COLUMNS_SQL = """
CASE WHEN order_date IS NULL OR trim(order_date, ' ') = '' THEN DATE '2021-01-01'
     WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
CASE WHEN sales_qty >= 0 THEN sales_qty ELSE 1 END AS sales_qty,
CASE WHEN sales_amount >= 0 THEN sales_amount ELSE 0 END AS sales_amount,
coalesce(nullif(upper(trim(currency, ' ')), ''), 'INR') AS currency, user_id, r_id
"""

STREAMING_ORDER_CLEANING_SQL = "SELECT serial_no, " + _CLEAN_ORDER_COLUMNS_SQL + " FROM raw_orders"

STREAMING_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM raw_orders"

STREAMING_RESTAURANT_RUNNING_TOTALS_SQL = (
    "SELECT r_id, count(*) AS order_lines, CAST(sum(sales_amount) AS BIGINT) AS total_amount FROM (SELECT "
    + _CLEAN_ORDER_COLUMNS_SQL + " FROM raw_orders) GROUP BY r_id"
)

STREAMING_DAILY_REVENUE_SQL = (
    "SELECT order_date, count(*) AS order_lines, CAST(sum(sales_amount) AS BIGINT) AS total_amount FROM (SELECT "
    + _CLEAN_ORDER_COLUMNS_SQL + " FROM raw_orders) WHERE order_date IS NOT NULL GROUP BY order_date"
)
