"""Analytic and audit jobs, each of ``(spark, root)`` over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs.common import Cleaned
from tiffin.operators import audit
from tiffin.plans import analytics as A
from tiffin.plans import cleaning, marts


def _menu_master(c: Cleaned) -> DataFrame:
    return marts.menu_restaurant_master(c.menu, c.food, c.restaurant)


def restaurant_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-restaurant order summary."""
    c = Cleaned(spark, root, as_of)
    return A.restaurant_performance(c.orders, c.restaurant_columns("name", "city"))


def menu_price_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Menu price distribution per dish cuisine."""
    return A.menu_price_analysis(Cleaned(spark, root).menu)


def popular_restaurants_by_city(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Top ten restaurants per city by order lines."""
    c = Cleaned(spark, root, as_of)
    return A.popular_restaurants_by_city(c.orders, c.restaurant_columns("name", "city"))


def cuisine_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order volume, revenue and reach per restaurant cuisine text."""
    c = Cleaned(spark, root, as_of)
    return A.cuisine_performance(c.orders, c.restaurant_columns("cuisine"))


def demographic_spending(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Spend by gender, age decade and occupation."""
    c = Cleaned(spark, root, as_of)
    return A.demographic_spending(
        c.orders, cleaning.clean_users(c.raw.users, columns=["user_id", "gender", "age", "occupation"])
    )


def monthly_revenue_by_city_currency(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly lines, quantity and revenue per city and currency."""
    c = Cleaned(spark, root, as_of)
    return A.monthly_revenue_by_city_currency(c.orders, c.restaurant_columns("city"))


def daily_sales_moving_average(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily revenue with a trailing seven-day average."""
    return A.daily_sales_moving_average(Cleaned(spark, root, as_of).orders)


def revenue_rollup_city_restaurant(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Revenue subtotals per city and restaurant, per city, and in total."""
    c = Cleaned(spark, root, as_of)
    return A.revenue_rollup_city_restaurant(c.orders, c.restaurant_columns("city"))


def monthly_revenue_pivot_by_currency(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly revenue with one column per currency group."""
    return A.monthly_revenue_pivot_by_currency(Cleaned(spark, root, as_of).orders)


def top_menu_items_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Three most expensive matched dishes per restaurant."""
    return A.top_menu_items_per_restaurant(_menu_master(Cleaned(spark, root)))


def user_order_gaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ordering days and gaps between them per user."""
    return A.user_order_gaps(Cleaned(spark, root, as_of).orders)


def user_running_spend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily and cumulative spend per user."""
    return A.user_running_spend(Cleaned(spark, root, as_of).orders)


def user_favourite_restaurant(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each user's most frequent restaurant and its share."""
    return A.user_favourite_restaurant(Cleaned(spark, root, as_of).orders)


def repeat_customer_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customers and returning customers per restaurant."""
    return A.repeat_customer_rate(Cleaned(spark, root, as_of).orders)


def first_order_cohort_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly first-order cohorts and their later activity."""
    return A.first_order_cohort_retention(Cleaned(spark, root, as_of).orders)


def users_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Registered users who never ordered."""
    c = Cleaned(spark, root)
    return A.users_without_orders(c.users, c.raw.orders)


def veg_share_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Vegetarian share of each restaurant's matched menu."""
    return A.veg_share_per_restaurant(_menu_master(Cleaned(spark, root)))


def city_cuisine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants per city and single cuisine."""
    return A.city_cuisine_counts(Cleaned(spark, root).restaurant)


def price_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Matched dishes per city and 100-rupee price band."""
    return A.price_band_distribution(_menu_master(Cleaned(spark, root)))


def rating_cost_correlation_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Rating-cost correlation per city."""
    return A.rating_cost_correlation_by_city(Cleaned(spark, root).restaurant)


def orphan_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order keys without a known user or restaurant."""
    c = Cleaned(spark, root)
    return A.orphan_order_keys(c.raw.orders, c.users, c.restaurant)


def orphan_menu_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned menu entries left out of the wide menu table."""
    c = Cleaned(spark, root)
    return A.orphan_menu_rows(c.menu, c.food, c.restaurant)


def menu_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five-row menu preview."""
    return A.menu_preview(Cleaned(spark, root).menu)


def orders_preview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Five-row order preview."""
    return A.orders_preview(Cleaned(spark, root, as_of).orders)


def row_count_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rows of the five cleaned tables and the three join results."""
    c = Cleaned(spark, root, as_of)
    orders_users = marts.orders_users_master(c.orders, c.users)
    return audit.row_count_audit({
        "food": c.food,
        "restaurant": c.restaurant,
        "menu": c.menu,
        "users": c.users,
        "orders": c.orders,
        "menu_restaurant_master": _menu_master(c),
        "orders_users_master": orders_users,
        "complete_master_table": marts.complete_master_table(orders_users, c.restaurant),
    })


def key_cardinality_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct join keys, NULL counted, on both sides of the order joins."""
    c = Cleaned(spark, root, as_of)
    return audit.key_cardinality_audit([
        ("orders", "user_id", c.orders),
        ("users", "user_id", c.users),
        ("orders", "r_id", c.orders),
        ("restaurant", "id", c.restaurant),
    ])


def restaurant_co_customer_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Five most similar restaurants per restaurant by shared customers."""
    return A.restaurant_co_customer_similarity(Cleaned(spark, root).raw.orders)


def restaurant_monthly_growth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Month-over-month revenue per restaurant."""
    return A.restaurant_monthly_growth(Cleaned(spark, root, as_of).orders)


def currency_mix_by_city(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order lines and revenue per currency in each city."""
    c = Cleaned(spark, root, as_of)
    return A.currency_mix_by_city(c.orders, c.restaurant_columns("city"))
