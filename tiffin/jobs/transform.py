"""Jobs for the cleaned, master and summary tables, each of ``(spark, root)``.

``root`` is the folder holding the raw exports as ``raw_<name>.parquet``.
Jobs that depend on the run date take ``as_of`` (default: the session's
``tiffin.asOf`` or the library default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs.common import Cleaned
from tiffin.plans import marts


def clean_food(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned food catalogue."""
    return Cleaned(spark, root).food


def clean_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned restaurant catalogue."""
    return Cleaned(spark, root).restaurant


def clean_menu(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned menu entries."""
    return Cleaned(spark, root).menu


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned user records, password withheld."""
    return Cleaned(spark, root).users


def clean_orders(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Cleaned order lines, every row kept."""
    return Cleaned(spark, root, as_of, spread_orders=True).orders


def menu_restaurant_master(spark: SparkSession, root: str) -> DataFrame:
    """Menu entries with their food and restaurant attributes."""
    c = Cleaned(spark, root)
    return marts.menu_restaurant_master(c.menu, c.food, c.restaurant)


def orders_users_master(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order lines with user attributes."""
    c = Cleaned(spark, root, as_of, spread_orders=True)
    return marts.orders_users_master(c.orders, c.users)


def complete_master_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order lines with user and restaurant attributes."""
    c = Cleaned(spark, root, as_of, spread_orders=True)
    return marts.complete_master_table(marts.orders_users_master(c.orders, c.users), c.restaurant)


def food_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Food lookup table."""
    return marts.food_metadata(Cleaned(spark, root).food)


def restaurant_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant lookup table."""
    return marts.restaurant_metadata(Cleaned(spark, root).restaurant)


def restaurant_menu_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-restaurant menu summary."""
    return marts.restaurant_menu_summary(Cleaned(spark, root).menu)


def user_behavior_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-user ordering summary."""
    c = Cleaned(spark, root, as_of)
    return marts.user_behavior_summary(c.orders, c.users)


def city_restaurant_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-city restaurant summary."""
    return marts.city_restaurant_summary(Cleaned(spark, root).restaurant)
