"""Wide master tables (stage2) and lookup / summary tables (stage3).

All inputs are cleaned tables.  The summaries read the cleaned tables, not
the masters, and aggregate before they join so that the join moves one row
per group instead of one row per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import fill_default
from tiffin.operators.relational import inner_lookup, left_lookup, project_rename
from tiffin.plans.cleaning import CLEANED_CTES

# Sentinels that stand in for unknown users and restaurants in the masters.
UNKNOWN_USER = {
    "user_name": "Unknown User",
    "email": "unknown@example.com",
    "age": 0,
    "gender": "UNKNOWN",
    "marital_status": "Unknown",
    "occupation": "Unknown",
    "monthly_income": 0,
}
UNKNOWN_RESTAURANT = {
    "restaurant_name": "Unknown Restaurant",
    "city": "Unknown City",
    "rating": 0.0,
    "rating_count": 0,
    "restaurant_avg_cost": 0,
    "restaurant_cuisine": "Unknown",
}
# Sentinels in the per-user summary, which names unknowns differently.
UNKNOWN_SUMMARY_USER = {"name": "Unknown", "age": 0, "gender": "UNKNOWN", "occupation": "Unknown"}


def menu_restaurant_master(menu: DataFrame, food: DataFrame, restaurant: DataFrame,
                           food_rows: int | None = None, restaurant_rows: int | None = None) -> DataFrame:
    """Menu entries that have both a known food and a known restaurant; no defaults."""
    with_food = inner_lookup(menu.withColumnRenamed("cuisine", "menu_cuisine"), food, "f_id", "f_id", food_rows)
    rest = project_rename(
        restaurant,
        [("id", "id"), ("name", "restaurant_name"), ("city", "city"), ("rating", "rating"),
         ("rating_count", "rating_count"), ("cost", "restaurant_avg_cost"),
         ("cuisine", "restaurant_cuisine"), ("lic_no", "lic_no"), ("link", "link")],
    )
    both = inner_lookup(with_food, rest, "r_id", "id", restaurant_rows)
    return both.select(
        "menu_id", "r_id", "f_id", "menu_cuisine", "price", "item", "veg_or_non_veg",
        "restaurant_name", "city", "rating", "rating_count", "restaurant_avg_cost",
        "restaurant_cuisine", "lic_no", "link",
    )


def orders_users_master(orders: DataFrame, users: DataFrame, users_rows: int | None = None) -> DataFrame:
    """Every order line with its user's attributes, sentinels for unknowns."""
    user_cols = project_rename(
        users,
        [("user_id", "user_id"), ("name", "user_name"), ("email", "email"), ("age", "age"),
         ("gender", "gender"), ("marital_status", "marital_status"), ("occupation", "occupation"),
         ("monthly_income", "monthly_income")],
    )
    joined = left_lookup(orders, user_cols, "user_id", "user_id", users_rows)
    return joined.select(
        "order_date", "sales_qty", "sales_amount", "currency", "user_id", "r_id",
        *[fill_default(c, v).alias(c) for c, v in UNKNOWN_USER.items()],
    )


def complete_master_table(orders_users: DataFrame, restaurant: DataFrame,
                          restaurant_rows: int | None = None) -> DataFrame:
    """The order-user master with restaurant attributes: the main fact table.

    Rating is widened from float to double; ``lic_no`` and ``link`` stay NULL
    for unknown restaurants.
    """
    rest = restaurant.select(
        F.col("id"),
        F.col("name").alias("restaurant_name"),
        "city",
        F.col("rating").cast("double").alias("rating"),
        "rating_count",
        F.col("cost").alias("restaurant_avg_cost"),
        F.col("cuisine").alias("restaurant_cuisine"),
        "lic_no",
        "link",
    )
    joined = left_lookup(orders_users, rest, "r_id", "id", restaurant_rows)
    return joined.select(
        "order_date", "sales_qty", "sales_amount", "currency", "user_id",
        *UNKNOWN_USER.keys(),
        "r_id",
        *[fill_default(c, v).alias(c) for c, v in UNKNOWN_RESTAURANT.items()],
        "lic_no", "link",
    )


def restaurant_menu_summary(menu: DataFrame) -> DataFrame:
    """Per menu ``r_id``: sorted menu ids, mean price (0.0 defaults count), item count."""
    return menu.groupBy("r_id").agg(
        F.sort_array(F.collect_list("menu_id")).alias("menu_ids"),
        F.avg("price").alias("avg_menu_price"),
        F.count(F.lit(1)).alias("total_menu_items"),
    )


def food_metadata(food: DataFrame) -> DataFrame:
    """Food lookup: id, item and diet flag of every cleaned food."""
    return food.select("f_id", "item", "veg_or_non_veg")


def restaurant_metadata(restaurant: DataFrame) -> DataFrame:
    """Restaurant lookup without link, address and menu path."""
    return restaurant.select("id", "name", "city", "rating", "rating_count", "cost", "cuisine", "lic_no")


def user_behavior_summary(orders: DataFrame, users: DataFrame, users_rows: int | None = None) -> DataFrame:
    """Per ordering user (NULL user one group): spend, quantity, mean, reach, dates.

    ``total_orders`` sums quantity rather than counting lines, and amounts in
    different currencies are added unconverted, as the export defines them.
    Orders are aggregated by user first, so the join to users moves one row
    per user.
    """
    per_user = orders.groupBy("user_id").agg(
        F.sum("sales_amount").alias("total_spent"),
        F.sum("sales_qty").alias("total_orders"),
        F.avg("sales_amount").alias("avg_order_value"),
        F.count_distinct("r_id").alias("unique_restaurants"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
    )
    attrs = users.select("user_id", "name", "age", "gender", "occupation")
    joined = left_lookup(per_user, attrs, "user_id", "user_id", users_rows)
    return joined.select(
        "user_id",
        *[fill_default(c, v).alias(c) for c, v in UNKNOWN_SUMMARY_USER.items()],
        F.col("total_spent").cast("bigint").alias("total_spent"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "avg_order_value", "unique_restaurants", "last_order_date", "first_order_date",
    )


def city_restaurant_summary(restaurant: DataFrame) -> DataFrame:
    """Per cleaned city (case-sensitive, NULL one group): count, means, cuisine set."""
    return restaurant.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_restaurants"),
        F.avg("rating").alias("avg_city_rating"),
        F.avg("cost").alias("avg_city_cost"),
        F.sort_array(F.collect_set("cuisine")).alias("available_cuisines"),
    )


# ----------------------------------------------------------------- SQL
MENU_RESTAURANT_MASTER_SQL = CLEANED_CTES + """
SELECT m.menu_id, m.r_id, m.f_id, m.cuisine AS menu_cuisine, m.price, f.item, f.veg_or_non_veg,
       r.name AS restaurant_name, r.city, r.rating, r.rating_count, r.cost AS restaurant_avg_cost,
       r.cuisine AS restaurant_cuisine, r.lic_no, r.link
FROM menu m JOIN food f ON m.f_id = f.f_id JOIN restaurant r ON m.r_id = r.id
"""

ORDERS_USERS_MASTER_SELECT = """
SELECT o.order_date, o.sales_qty, o.sales_amount, o.currency, o.user_id, o.r_id,
       coalesce(u.name, 'Unknown User') AS user_name, coalesce(u.email, 'unknown@example.com') AS email,
       coalesce(u.age, 0) AS age, coalesce(u.gender, 'UNKNOWN') AS gender,
       coalesce(u.marital_status, 'Unknown') AS marital_status, coalesce(u.occupation, 'Unknown') AS occupation,
       coalesce(u.monthly_income, 0) AS monthly_income
FROM orders o LEFT JOIN users u ON o.user_id = u.user_id
"""
ORDERS_USERS_MASTER_SQL = CLEANED_CTES + ORDERS_USERS_MASTER_SELECT

COMPLETE_MASTER_SELECT = """
SELECT ou.order_date, ou.sales_qty, ou.sales_amount, ou.currency, ou.user_id, ou.user_name, ou.email,
       ou.age, ou.gender, ou.marital_status, ou.occupation, ou.monthly_income, ou.r_id,
       coalesce(r.name, 'Unknown Restaurant') AS restaurant_name, coalesce(r.city, 'Unknown City') AS city,
       coalesce(CAST(r.rating AS DOUBLE), 0.0) AS rating, coalesce(r.rating_count, 0) AS rating_count,
       coalesce(r.cost, 0) AS restaurant_avg_cost, coalesce(r.cuisine, 'Unknown') AS restaurant_cuisine,
       r.lic_no, r.link
FROM (""" + ORDERS_USERS_MASTER_SELECT + """) ou LEFT JOIN restaurant r ON ou.r_id = r.id
"""
COMPLETE_MASTER_TABLE_SQL = CLEANED_CTES + COMPLETE_MASTER_SELECT

# CTE list extended with the complete master, for analytic queries over it.
MASTER_CTES = CLEANED_CTES + ", complete_master AS (" + COMPLETE_MASTER_SELECT + ")"
MENU_MASTER_CTES = CLEANED_CTES + ", menu_master AS (" + MENU_RESTAURANT_MASTER_SQL.replace(CLEANED_CTES, "") + ")"

RESTAURANT_MENU_SUMMARY_SQL = CLEANED_CTES + """
SELECT r_id, list_sort(list(menu_id)) AS menu_ids,
       CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) / count(price) AS avg_menu_price,
       count(*) AS total_menu_items
FROM menu GROUP BY r_id
"""

FOOD_METADATA_SQL = CLEANED_CTES + "SELECT f_id, item, veg_or_non_veg FROM food"

RESTAURANT_METADATA_SQL = CLEANED_CTES + (
    "SELECT id, name, city, rating, rating_count, cost, cuisine, lic_no FROM restaurant"
)

USER_BEHAVIOR_SUMMARY_SQL = CLEANED_CTES + """
SELECT o.user_id, coalesce(u.name, 'Unknown') AS name, coalesce(u.age, 0) AS age,
       coalesce(u.gender, 'UNKNOWN') AS gender, coalesce(u.occupation, 'Unknown') AS occupation,
       CAST(sum(o.sales_amount) AS BIGINT) AS total_spent, CAST(sum(o.sales_qty) AS BIGINT) AS total_orders,
       avg(o.sales_amount) AS avg_order_value, count(DISTINCT o.r_id) AS unique_restaurants,
       max(o.order_date) AS last_order_date, min(o.order_date) AS first_order_date
FROM orders o LEFT JOIN users u ON o.user_id = u.user_id
GROUP BY o.user_id, u.name, u.age, u.gender, u.occupation
"""

CITY_RESTAURANT_SUMMARY_SQL = CLEANED_CTES + """
SELECT city, count(*) AS total_restaurants, avg(CAST(rating AS DOUBLE)) AS avg_city_rating,
       avg(cost) AS avg_city_cost,
       coalesce(list_sort(list(DISTINCT cuisine) FILTER (WHERE cuisine IS NOT NULL)), []) AS available_cuisines
FROM restaurant GROUP BY city
"""
