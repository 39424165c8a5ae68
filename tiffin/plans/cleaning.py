"""Table cleaners: each maps a raw export to its cleaned (stage1) table.

Catalogue cleaners keep the lowest ``serial_no`` copy of each natural key
(one shuffle on the key, with map-side reduction of copies) and then drop
rows whose key is NULL.  Orders are cleaned row by row with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import (
    code_or_default,
    date_or_default,
    decimal_from_text,
    default_if_negative,
    integer_from_text,
    lower_email,
    repair_price,
    trim_text,
    upper_code,
)
from tiffin.operators.relational import dedupe_by_key, require_keys


def _clean_catalogue(raw: DataFrame, key: str, rules: dict[str, Column], columns: Sequence[str] | None) -> DataFrame:
    """One row per non-NULL ``key``, each column by its rule.

    ``columns`` limits the result; the scan and the shuffle then carry only
    those, since a deduplication would keep all others alive.
    """
    wanted = list(columns or rules)
    kept = require_keys(dedupe_by_key(raw.select("serial_no", *wanted), [key]), [key])
    return kept.select(*[rules[c].alias(c) for c in wanted])


def clean_food(raw: DataFrame) -> DataFrame:
    """One row per non-NULL ``f_id``: trimmed item, trimmed upper-case diet flag."""
    kept = require_keys(dedupe_by_key(raw, ["f_id"]), ["f_id"])
    return kept.select(
        "f_id",
        trim_text("item").alias("item"),
        upper_code("veg_or_non_veg").alias("veg_or_non_veg"),
    )


def restaurant_rules() -> dict[str, Column]:
    """Every cleaned restaurant column as an expression over the raw row."""
    return {
        "id": F.col("id"),
        "name": trim_text("name"),
        "city": trim_text("city"),
        "rating": decimal_from_text("rating"),
        "rating_count": integer_from_text("rating_count"),
        "cost": integer_from_text("cost"),
        "cuisine": trim_text("cuisine"),
        "lic_no": F.col("lic_no"),
        "link": F.col("link"),
        "address": F.col("address"),
        "menu": F.col("menu"),
    }


def clean_restaurant(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``id`` with rating, rating count and cost parsed from text; all or some ``columns``."""
    return _clean_catalogue(raw, "id", restaurant_rules(), columns)


def clean_menu(raw: DataFrame) -> DataFrame:
    """One row per ``menu_id`` whose surviving copy has both links; price repaired.

    Deduplication runs first and the link check after it, so an id vanishes
    when its lowest-numbered copy lacks ``r_id`` or ``f_id`` even if another
    copy was complete.  Keys are compared and kept untrimmed.
    """
    kept = require_keys(dedupe_by_key(raw, ["menu_id"]), ["menu_id", "r_id", "f_id"])
    return kept.select(
        "menu_id",
        "r_id",
        "f_id",
        trim_text("cuisine").alias("cuisine"),
        repair_price("price").alias("price"),
    )


def clean_users(raw: DataFrame, keep_password: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``user_id``; text normalised, income digits parsed; all or some ``columns``.

    The stored credential is withheld unless ``keep_password`` is set.
    """
    return _clean_catalogue(raw, "user_id", {
        "user_id": F.col("user_id"),
        "name": trim_text("name"),
        "email": lower_email("email"),
        **({"password": F.col("password")} if keep_password else {}),
        "age": F.col("age"),
        "gender": upper_code("gender"),
        "marital_status": trim_text("marital_status"),
        "occupation": trim_text("occupation"),
        "monthly_income": integer_from_text("monthly_income"),
        "educational_qualifications": F.col("educational_qualifications"),
        "family_size": F.col("family_size"),
    }, columns)


def clean_order_columns(raw: DataFrame, as_of: _dt.date | str, keep_serial_no: bool = False) -> DataFrame:
    """Row-wise order cleaning (no shuffle), optionally keeping ``serial_no``."""
    cols = ["serial_no"] if keep_serial_no else []
    cols += [
        date_or_default("order_date", as_of).alias("order_date"),
        default_if_negative("sales_qty", 1).alias("sales_qty"),
        default_if_negative("sales_amount", 0).alias("sales_amount"),
        code_or_default("currency", "INR").alias("currency"),
        "user_id",
        "r_id",
    ]
    return raw.select(*cols)


def clean_orders(raw: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Every order row, with quantity, amount, date and currency defaulted.

    No deduplication and no key filter: re-delivered copies and orphan keys
    stay.  Quantity NULL or negative gives 1, amount NULL or negative gives 0,
    a NULL or blank date gives ``as_of``, a blank currency gives INR.
    """
    return clean_order_columns(raw, as_of)


# ----------------------------------------------------------------- SQL
# Reference SQL for DuckDB over the raw tables registered as views, stating
# what each cleaner returns.  Later queries build on these as CTEs.
CLEAN_FOOD_SQL = """
SELECT f_id, trim(item, ' ') AS item, upper(trim(veg_or_non_veg, ' ')) AS veg_or_non_veg
FROM (SELECT *, row_number() OVER (PARTITION BY f_id ORDER BY serial_no) AS rn FROM raw_food)
WHERE rn = 1 AND f_id IS NOT NULL
"""

RESTAURANT_COLUMNS_SQL = """
       id, trim(name, ' ') AS name, trim(city, ' ') AS city,
       TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) AS rating,
       CASE WHEN regexp_replace(rating_count, '[^0-9]', '', 'g') ~ '^[0-9]+$'
            THEN TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS INTEGER) END AS rating_count,
       CASE WHEN regexp_replace(cost, '[^0-9]', '', 'g') ~ '^[0-9]+$'
            THEN TRY_CAST(regexp_replace(cost, '[^0-9]', '', 'g') AS INTEGER) END AS cost,
       trim(cuisine, ' ') AS cuisine, lic_no, link, address, menu
"""

CLEAN_RESTAURANT_SQL = "SELECT" + RESTAURANT_COLUMNS_SQL + """
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY serial_no) AS rn FROM raw_restaurant)
WHERE rn = 1 AND id IS NOT NULL
"""

CLEAN_MENU_SQL = """
SELECT menu_id, r_id, f_id, trim(cuisine, ' ') AS cuisine,
       CASE WHEN price IS NULL THEN 0.0
            WHEN isnan(price) OR isinf(price) THEN NULL
            ELSE abs(price) END AS price
FROM (SELECT *, row_number() OVER (PARTITION BY menu_id ORDER BY serial_no) AS rn FROM raw_menu)
WHERE rn = 1 AND menu_id IS NOT NULL AND r_id IS NOT NULL AND f_id IS NOT NULL
"""

CLEAN_USERS_SQL = """
SELECT user_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, age,
       upper(trim(gender, ' ')) AS gender, trim(marital_status, ' ') AS marital_status,
       trim(occupation, ' ') AS occupation,
       CASE WHEN regexp_replace(monthly_income, '[^0-9]', '', 'g') ~ '^[0-9]+$'
            THEN TRY_CAST(regexp_replace(monthly_income, '[^0-9]', '', 'g') AS INTEGER) END AS monthly_income,
       educational_qualifications, family_size
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY serial_no) AS rn FROM raw_users)
WHERE rn = 1 AND user_id IS NOT NULL
"""

CLEAN_ORDERS_SQL = """
SELECT CASE WHEN order_date IS NULL OR trim(order_date, ' ') = '' THEN DATE '2021-01-01'
            WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       CASE WHEN sales_qty >= 0 THEN sales_qty ELSE 1 END AS sales_qty,
       CASE WHEN sales_amount >= 0 THEN sales_amount ELSE 0 END AS sales_amount,
       coalesce(nullif(upper(trim(currency, ' ')), ''), 'INR') AS currency,
       user_id, r_id
FROM raw_orders
"""

# WITH clause defining the five cleaned tables (run date 2021-01-01).
CLEANED_CTES = (
    "WITH food AS (" + CLEAN_FOOD_SQL + "), restaurant AS (" + CLEAN_RESTAURANT_SQL + "), menu AS ("
    + CLEAN_MENU_SQL + "), users AS (" + CLEAN_USERS_SQL + "), orders AS (" + CLEAN_ORDERS_SQL + ")"
)
