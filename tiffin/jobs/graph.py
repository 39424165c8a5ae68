"""Graph jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.graph import bipartite_components, component_sizes
from tiffin.sources.raw import RawInputs


def user_restaurant_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of users and restaurants linked by orders, labelled by their smallest user id."""
    orders = RawInputs(spark, root).orders
    edges = orders.where(F.col("user_id").isNotNull() & F.col("r_id").isNotNull()).select("user_id", "r_id")
    users, restaurants = bipartite_components(edges, "user_id", "r_id")
    sizes = component_sizes(users, restaurants)
    return users.join(sizes, "component").select(
        "user_id", "component",
        F.col("left_nodes").alias("component_users"),
        F.col("right_nodes").alias("component_restaurants"),
    )
