"""Access to the five raw exports under one root folder.

The session setting ``tiffin.inputFormat`` says how they are stored:

* ``parquet`` (the default): ``raw_orders.parquet`` and so on;
* ``csv``: ``raw_orders.csv`` and so on, each a file or a folder of files;
* ``zip``: any number of zip archives with members ``raw_orders.csv`` and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.relational import limit_task_input
from tiffin.settings import INPUT_FORMAT_CONF
from tiffin.sources.archive import any_archive_holds, zip_csv_scan
from tiffin.sources.csv import csv_scan
from tiffin.tables import RAW_SCHEMAS, raw_schema


def raw_path(root: str, name: str, suffix: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{suffix}"


def read_raw(spark: SparkSession, root: str, name: str, stored_as: str | None = None) -> DataFrame:
    """Read one raw export bound to its declared schema; an absent export is an error.

    From Parquet, only the columns a plan uses are read and row filters
    reach the scan as pushed predicates.
    """
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    stored_as = stored_as or spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    if stored_as == "csv":
        return csv_scan(spark, raw_path(root, name, "csv"), raw_schema(name))
    if stored_as == "zip":
        if not any_archive_holds(spark, root, f"{name}.csv"):
            raise FileNotFoundError(f"no archive under {root} holds {name}.csv")
        return zip_csv_scan(spark, root, f"{name}.csv", raw_schema(name))
    if stored_as != "parquet":
        raise ValueError(f"{INPUT_FORMAT_CONF} must be parquet, csv or zip, not {stored_as!r}")
    return spark.read.schema(raw_schema(name)).parquet(raw_path(root, name))


class RawInputs:
    """Lazily opened raw exports of one root folder, in the session's input format or in ``stored_as``.

    Opening them also :func:`limits what a task takes in <tiffin.operators.relational.limit_task_input>`.
    """

    def __init__(self, spark: SparkSession, root: str, stored_as: str | None = None):
        limit_task_input(spark)
        self.spark = spark
        self.root = root
        self.stored_as = stored_as

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.stored_as)

    @property
    def food(self) -> DataFrame:
        return self["raw_food"]

    @property
    def restaurant(self) -> DataFrame:
        return self["raw_restaurant"]

    @property
    def menu(self) -> DataFrame:
        return self["raw_menu"]

    @property
    def users(self) -> DataFrame:
        return self["raw_users"]

    @property
    def orders(self) -> DataFrame:
        return self["raw_orders"]
