"""Estimate and sampling jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs.common import Cleaned
from tiffin.operators.sketches import sample_lines
from tiffin.plans import cleaning, estimates, marts
from tiffin.settings import resolve_as_of
from tiffin.sources.raw import RawInputs


def approx_distinct_users_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per restaurant."""
    return estimates.approx_distinct_users_per_restaurant(RawInputs(spark, root).orders)


def approx_daily_distinct_users(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Estimated distinct ordering users per day."""
    return estimates.approx_daily_distinct_users(Cleaned(spark, root, as_of).orders)


def approx_price_quantiles_per_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Approximate menu price quantiles per cuisine."""
    return estimates.approx_price_quantiles_per_cuisine(Cleaned(spark, root).menu)


def approx_top_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants with at least one percent of order lines."""
    return estimates.approx_top_restaurants(RawInputs(spark, root).orders)


def stratified_order_sample(spark: SparkSession, root: str, as_of=None, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A reproducible ``fraction`` sample of complete-master rows, drawn within each city.

    With one fraction for every city, keeping a row depends only on the row,
    so the draw happens on the raw order lines before cleaning and joins: only
    the sampled lines are joined.  It depends on a line's export number and,
    for re-delivered lines, on the number of the copy, not on where the
    input lies or how it is split.
    """
    as_of = resolve_as_of(spark, as_of)
    c = Cleaned(spark, root, as_of)
    orders = cleaning.clean_orders(sample_lines(RawInputs(spark, root).orders, fraction, seed), as_of)
    master = marts.complete_master_table(marts.orders_users_master(orders, c.users), c.restaurant)
    return master.select("order_date", "city", "r_id", "user_id", "sales_amount")
