"""Shared plumbing of the jobs: opening the raw exports and cleaning them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.relational import spread_rows
from tiffin.plans import cleaning
from tiffin.settings import resolve_as_of
from tiffin.sources.raw import RawInputs


class Cleaned:
    """Lazily built cleaned tables of one raw root and run date.

    Each property is a DataFrame plan, not data: nothing runs until a job
    writes or returns a result.  ``spread_orders`` is for jobs whose result
    has one row per order line: an export read by too few tasks is spread
    out first (aggregating jobs need not, as they reduce map-side).
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None, spread_orders: bool = False):
        self.spark = spark
        self.raw = RawInputs(spark, root)
        self.as_of = resolve_as_of(spark, as_of)
        self.spread_orders = spread_orders

    @cached_property
    def food(self) -> DataFrame:
        return cleaning.clean_food(self.raw.food)

    @cached_property
    def restaurant(self) -> DataFrame:
        return cleaning.clean_restaurant(self.raw.restaurant)

    def restaurant_columns(self, *columns: str) -> DataFrame:
        """``id`` and the named columns of the cleaned restaurants; no others are read."""
        return cleaning.clean_restaurant(self.raw.restaurant, ["id", *columns])

    @cached_property
    def menu(self) -> DataFrame:
        return cleaning.clean_menu(self.raw.menu)

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw.users)

    @cached_property
    def orders(self) -> DataFrame:
        raw = spread_rows(self.raw.orders) if self.spread_orders else self.raw.orders
        return cleaning.clean_orders(raw, self.as_of)
