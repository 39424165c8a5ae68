"""Order lines for outside analysts: no personal data, no rare customer profiles."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import fill_default
from tiffin.operators.relational import left_lookup
from tiffin.plans.marts import UNKNOWN_RESTAURANT, UNKNOWN_USER

PROFILE = ("gender", "age_band", "occupation")


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of the value's text in hex; NULL stays NULL.

    Without the secret nobody can compute the digest of a guessed value.  The
    padded secret is part of the query plan, so keep the plans and event logs
    of a release as safe as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def anonymised_order_release(orders: DataFrame, users: DataFrame, restaurant: DataFrame, secret: str,
                             k: int = 5) -> DataFrame:
    """Every cleaned order line with a keyed digest for its user and only profiles that ``k`` users share.

    A profile is gender, age band (decade) and occupation.  It is hidden, all
    three columns NULL, where fewer than ``k`` ordering users have it.
    Profiles are settled on one row per user before the order lines are
    joined, so the lines are joined to users once.
    """
    attributes = users.select("user_id", "gender", "age", "occupation")
    customers = left_lookup(orders.select("user_id").distinct(), attributes, "user_id", "user_id").select(
        "user_id",
        fill_default("gender", UNKNOWN_USER["gender"]).alias("gender"),
        (F.floor(fill_default("age", UNKNOWN_USER["age"]) / 10) * 10).cast("int").alias("age_band"),
        fill_default("occupation", UNKNOWN_USER["occupation"]).alias("occupation"),
    )
    # count() leaves out the NULL user, whose lines still have a profile.
    common = customers.groupBy(*PROFILE).agg(F.count("user_id").alias("users")).where(F.col("users") >= k)
    shown = customers.join(common, list(PROFILE)).select(F.col("user_id").alias("customer"), *PROFILE)
    places = restaurant.select("id", F.col("name").alias("restaurant_name"), "city",
                               F.col("cuisine").alias("restaurant_cuisine"))
    lines = orders.join(shown, orders["user_id"].eqNullSafe(shown["customer"]), "left")
    return left_lookup(lines, places, "r_id", "id").select(
        "order_date", "sales_qty", "sales_amount", "currency", keyed_digest(F.col("user_id"), secret).alias("user_key"),
        *PROFILE, "r_id",
        *[fill_default(c, UNKNOWN_RESTAURANT[c]).alias(c) for c in ("restaurant_name", "city", "restaurant_cuisine")],
    )
