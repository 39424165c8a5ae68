"""What ordering users may do next: order again, or try another restaurant."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import valid_iso_date
from tiffin.plans.models import fit_stored
from tiffin.settings import new_run_folder

HORIZON_DAYS = 90
RECOMMENDED = 10
_HABITS = ("recency", "tenure", "lines", "days", "recent_lines", "pace")


def _habits(history: DataFrame, day: _dt.date) -> DataFrame:
    """Ordering habits of every user with a line before ``day``, on log scales."""
    ago = F.datediff(F.lit(day), "order_date")
    counted = history.where(F.col("order_date") < F.lit(day)).groupBy("user_id").agg(
        F.min(ago).alias("last"), F.max(ago).alias("first"), F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("days"), F.sum(F.when(ago <= HORIZON_DAYS, F.col("lines")).otherwise(0)).alias("recent"),
    )
    return counted.select(
        "user_id", F.log1p("last").alias("recency"), F.log1p("first").alias("tenure"), F.log1p("lines").alias("lines"),
        F.log1p("days").alias("days"), F.log1p("recent").alias("recent_lines"),
        F.log1p(F.col("days") * HORIZON_DAYS / F.col("first")).alias("pace"),
    )


def user_reorder_prediction(orders: DataFrame, as_of: _dt.date) -> DataFrame:
    """(user_id, p_reorder): chance that a past customer orders within 90 days from ``as_of`` on.

    A logistic regression learns from the same question asked 90 days
    earlier, whose answer the history holds.  Only raw order lines with a
    readable date before ``as_of`` are used.  Without both answers in the
    history everybody gets the share seen there.
    """
    spark = orders.sparkSession
    stored = new_run_folder(spark, "order-days")
    orders.select("user_id", valid_iso_date("order_date").alias("order_date")).where(
        F.col("user_id").isNotNull() & (F.col("order_date") < F.lit(as_of))
    ).groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("lines")).write.parquet(stored)
    history = spark.read.parquet(stored)

    start = as_of - _dt.timedelta(days=HORIZON_DAYS)
    returned = history.where(F.col("order_date") >= F.lit(start)).select("user_id").distinct().withColumn("label", F.lit(1.0))
    known = _habits(history, start).join(returned, "user_id", "left").fillna(0.0, ["label"])
    users, again = known.agg(F.count("label"), F.sum("label")).first()
    now = _habits(history, as_of)
    if not users or again in (0, users):
        return now.select("user_id", F.lit((again or 0) / users if users else 0.5).alias("p_reorder"))
    model = fit_stored(Pipeline(stages=[
        VectorAssembler(inputCols=list(_HABITS), outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001),
    ]), known, "reorder")
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("p_reorder"))


def _by_popularity(tried: DataFrame) -> DataFrame:
    """(r_id, place): restaurants numbered from 1 by their customers, ties by id.

    The sorted table is stored with its partition numbers, so places are
    counted within partitions and no task numbers all restaurants.
    """
    spark = tried.sparkSession
    stored = new_run_folder(spark, "popularity")
    tried.groupBy("r_id").agg(F.count(F.lit(1)).alias("customers")).orderBy(F.desc("customers"), "r_id").select(
        "*", F.spark_partition_id().alias("part")
    ).write.parquet(stored)
    ranked = spark.read.parquet(stored)
    # One row per partition, so this window without keys stays small.
    sizes = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("customers"), "r_id"))
    return ranked.join(sizes.select("part", earlier.alias("before")), "part").select(
        "r_id", (F.col("before") + within).alias("place")
    )


def restaurant_recommendations(orders: DataFrame, restaurant: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """(user_id, rank, r_id): the ``count`` restaurants with most customers that each user has not tried.

    Restaurants are numbered by popularity.  A user's n-th untried place
    follows from the places tried before it, so no user is paired with
    restaurants other than those tried and those recommended.
    """
    spark = orders.sparkSession
    stored = new_run_folder(spark, "tried-restaurants")
    orders.where("user_id IS NOT NULL").select("user_id", "r_id").distinct().join(
        restaurant.select(F.col("id").alias("r_id")), "r_id", "left_semi"
    ).write.parquet(stored)
    tried = spark.read.parquet(stored)
    places = _by_popularity(tried)

    # Number of untried places before each tried one.
    untried = F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    passed = tried.join(places, "r_id").select("user_id", untried.alias("untried"))
    wanted = passed.groupBy("user_id").agg(
        F.array(*[F.lit(n) + F.count_if(F.col("untried") < n) for n in range(1, count + 1)]).alias("places")
    ).select("user_id", F.posexplode("places").alias("position", "place"))
    return wanted.join(places, "place").select("user_id", (F.col("position") + 1).alias("rank"), "r_id")
