"""Fast estimates for dashboards: distinct customers, price quantiles,
heavy-hitter restaurants, and a reproducible order sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters

QUARTILES_AND_P90 = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def approx_distinct_users_per_restaurant(raw_orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per non-NULL ``r_id``."""
    return approx_distinct(raw_orders.where(F.col("r_id").isNotNull()), ["r_id"], "user_id")


def approx_daily_distinct_users(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering users per order date."""
    dated = orders.where(F.col("order_date").isNotNull() & F.col("user_id").isNotNull())
    return approx_distinct(dated, ["order_date"], "user_id")


def approx_price_quantiles_per_cuisine(menu: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of menu prices per dish cuisine."""
    return approx_quantiles(menu.where(F.col("price").isNotNull()), ["cuisine"], "price", QUARTILES_AND_P90, accuracy)


def approx_top_restaurants(raw_orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Restaurants holding at least ``share`` of the order lines with a restaurant."""
    return heavy_hitters(raw_orders.where(F.col("r_id").isNotNull()).select("r_id"), "r_id", share)
