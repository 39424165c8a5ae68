"""Laws the tables obey on the shared test data (with NULLs and repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from tiffin.jobs.common import Cleaned
from tiffin.plans import analytics, cleaning, marts
from tiffin.sources.raw import RawInputs


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    return Cleaned(spark, os.path.join(data_dir, "odd"))


def test_cleaned_keys_unique_and_present(cleaned):
    for table, key in [("food", "f_id"), ("restaurant", "id"), ("menu", "menu_id"), ("users", "user_id")]:
        df = getattr(cleaned, table)
        row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"),
                     F.count_if(F.col(key).isNull()).alias("nulls")).first()
        assert row["n"] == row["d"] and row["nulls"] == 0, table


def test_masters_keep_every_order(cleaned):
    n = cleaned.orders.count()
    ou = marts.orders_users_master(cleaned.orders, cleaned.users)
    assert ou.count() == n
    assert marts.complete_master_table(ou, cleaned.restaurant).count() == n


def test_user_spend_adds_up(cleaned):
    total = cleaned.orders.agg(F.sum("sales_amount")).first()[0]
    summary = marts.user_behavior_summary(cleaned.orders, cleaned.users)
    assert summary.agg(F.sum("total_spent")).first()[0] == total


def test_results_survive_repartitioning(spark, data_dir):
    raw = RawInputs(spark, os.path.join(data_dir, "odd"))
    a = sorted(map(tuple, cleaning.clean_menu(raw.menu).collect()), key=repr)
    b = sorted(map(tuple, cleaning.clean_menu(raw.menu.repartition(13)).collect()), key=repr)
    assert a == b


def test_orphans_complete_the_menu_master(cleaned):
    master = marts.menu_restaurant_master(cleaned.menu, cleaned.food, cleaned.restaurant).select("menu_id")
    orphans = analytics.orphan_menu_rows(cleaned.menu, cleaned.food, cleaned.restaurant).select("menu_id")
    both = master.unionByName(orphans)
    assert both.count() == cleaned.menu.count() == both.distinct().count()


def test_rollup_levels_share_the_grand_total(cleaned):
    sums = {r[0]: r[1] for r in analytics.revenue_rollup_city_restaurant(cleaned.orders, cleaned.restaurant).groupBy("level")
            .agg(F.sum("total_amount")).collect()}
    assert len(set(sums.values())) == 1


def test_veg_counts_add_up(cleaned):
    mm = marts.menu_restaurant_master(cleaned.menu, cleaned.food, cleaned.restaurant)
    bad = analytics.veg_share_per_restaurant(mm).where(
        F.col("veg_items") + F.col("non_veg_items") + F.col("other_items") != F.col("items"))
    assert bad.count() == 0


def test_cohort_month_zero_is_cohort_size(cleaned):
    ret = analytics.first_order_cohort_retention(cleaned.orders)
    assert ret.where((F.col("months_since") == 0) & (F.col("active_users") != F.col("cohort_size"))).count() == 0
