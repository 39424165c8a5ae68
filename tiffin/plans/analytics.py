"""Analytic tables over the cleaned and master tables.

Every query pre-aggregates to the grain it needs (restaurant, user-day,
city-month, ...) before any window or join, so a hot restaurant or a heavy
user reaches a window partition as one row per day or per partner rather
than one row per order line.  Windows only ever run over such bounded,
pre-aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.cleaning import fill_default
from tiffin.operators.quantiles import median_of_counts, stored_value_counts
from tiffin.operators.relational import left_lookup, preview
from tiffin.plans.cleaning import CLEANED_CTES
from tiffin.plans.marts import MASTER_CTES, MENU_MASTER_CTES, UNKNOWN_RESTAURANT, UNKNOWN_USER


# ------------------------------------------------------------ summaries
def with_restaurant(per_restaurant: DataFrame, restaurant: DataFrame, **columns: str) -> DataFrame:
    """Add restaurant columns (``result_name="source"``) to rows already aggregated by ``r_id``.

    No order line is joined, so a restaurant with a tenth of all lines costs
    the join no more than any other.  Unknown restaurants get the stand-in
    values of the wide order table.
    """
    wanted = restaurant.select("id", *[F.col(source).alias(name) for name, source in columns.items()])
    return left_lookup(per_restaurant, wanted, "r_id", "id").withColumns(
        {name: fill_default(name, UNKNOWN_RESTAURANT[name]) for name in columns}
    )


def restaurant_performance(orders: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Per ``r_id`` in orders (NULL one group): lines, quantity, revenue, reach, period."""
    per = orders.groupBy("r_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sales_qty").cast("bigint").alias("total_qty"),
        F.sum("sales_amount").cast("bigint").alias("total_amount"),
        F.avg("sales_amount").alias("avg_amount"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return with_restaurant(per, restaurant, restaurant_name="name", city="city").select("r_id", "restaurant_name", "city", *per.columns[1:])


def menu_price_analysis(menu: DataFrame) -> DataFrame:
    """Per dish cuisine: item counts and min / max / mean / exact median price.

    The menu is read once, into counts per cuisine and price; all figures come
    from those.
    """
    counts = stored_value_counts(menu, "cuisine", "price")
    priced = F.sum(F.when(F.col("price").isNotNull(), F.col("n")))
    stats = counts.groupBy("cuisine").agg(
        F.sum("n").alias("items"),
        F.coalesce(priced, F.lit(0)).alias("priced_items"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(F.col("price") * F.col("n")) / priced).alias("avg_price"),
    )
    median = median_of_counts(counts, "cuisine", "price").withColumnRenamed("cuisine", "_cuisine")
    return stats.join(median, stats["cuisine"].eqNullSafe(median["_cuisine"]), "left").select(
        "cuisine", "items", "priced_items", "min_price", "max_price", "avg_price",
        F.col("median").alias("median_price"),
    )


def popular_restaurants_by_city(orders: DataFrame, restaurant: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` restaurants per city by order lines (ties: smaller ``r_id``)."""
    per = orders.where(F.col("r_id").isNotNull()).groupBy("r_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sales_amount").cast("bigint").alias("total_amount"),
    )
    per = with_restaurant(per, restaurant, restaurant_name="name", city="city")
    w = Window.partitionBy("city").orderBy(F.col("order_lines").desc(), F.col("r_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("city", "rank", "r_id", "restaurant_name", "order_lines", "total_amount")
    )


def cuisine_performance(orders: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Per restaurant cuisine text: lines, revenue, mean amount, restaurants, users."""
    per = orders.groupBy("r_id", "user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("amount"), F.count("sales_amount").alias("amounts")
    )
    return with_restaurant(per, restaurant, restaurant_cuisine="cuisine").groupBy("restaurant_cuisine").agg(
        F.sum("lines").alias("order_lines"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.try_divide(F.sum("amount"), F.sum("amounts")).alias("avg_amount"),
        F.count_distinct("r_id").alias("distinct_restaurants"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def demographic_spending(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Spend per (gender, age decade, occupation) of the ordering user.

    Lines are summed per user before users are looked up, so each known user
    id is one row and counting rows counts users.
    """
    per = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("amount"), F.count("sales_amount").alias("amounts")
    )
    known = left_lookup(per, users.select("user_id", "gender", "age", "occupation"), "user_id", "user_id").withColumns(
        {c: fill_default(c, UNKNOWN_USER[c]) for c in ("gender", "age", "occupation")}
    )
    banded = known.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    return banded.groupBy("gender", "age_band", "occupation").agg(
        F.count("user_id").alias("distinct_users"),
        F.sum("lines").alias("order_lines"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.try_divide(F.sum("amount"), F.sum("amounts")).alias("avg_amount"),
    )


def monthly_revenue_by_city_currency(orders: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per (month, city, currency); NULL month a group."""
    per = orders.groupBy("r_id", F.trunc("order_date", "month").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_qty").alias("qty"), F.sum("sales_amount").alias("amount")
    )
    return with_restaurant(per, restaurant, city="city").groupBy("month", "city", "currency").agg(
        F.sum("lines").alias("order_lines"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )


def daily_sales_moving_average(orders: DataFrame, days: int = 7) -> DataFrame:
    """Daily lines and revenue with the trailing ``days``-day revenue average.

    Instead of a window over the whole timeline (one task), each day's total
    is sent to the ``days`` dates whose trailing window contains it and summed
    there: a shuffle keyed by date over one row per day.
    """
    daily = orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sales_amount").cast("bigint").alias("total_amount"),
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", days - 1))).alias("order_date"),
        F.col("total_amount").alias("contribution"),
    )
    trailing = spread.groupBy("order_date").agg(F.sum("contribution").alias("window_amount"))
    return daily.join(trailing, "order_date").select(
        "order_date", "order_lines", "total_amount", (F.col("window_amount") / F.lit(days)).alias("moving_avg_7d")
    )


def revenue_rollup_city_restaurant(orders: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Revenue at (city, restaurant), city and grand-total levels via ROLLUP."""
    per = orders.groupBy("r_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("amount"))
    rolled = with_restaurant(per, restaurant, city="city").rollup("city", "r_id").agg(
        F.grouping_id().alias("gid"),
        F.sum("lines").alias("order_lines"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )
    level = F.when(F.col("gid") == 0, "city_restaurant").when(F.col("gid") == 1, "city").otherwise("total")
    return rolled.select(level.alias("level"), "city", "r_id", "order_lines", "total_amount")


def monthly_revenue_pivot_by_currency(orders: DataFrame) -> DataFrame:
    """Monthly revenue pivoted to INR, USD and other-currency columns."""
    bucket = F.when(F.col("currency") == "INR", "inr").when(F.col("currency") == "USD", "usd").otherwise("other")
    pivoted = (
        orders.where(F.col("order_date").isNotNull())
        .select(F.date_format("order_date", "yyyy-MM").alias("month"), bucket.alias("bucket"), "sales_amount")
        .groupBy("month")
        .pivot("bucket", ["inr", "usd", "other"])
        .agg(F.sum("sales_amount"))
    )
    return pivoted.select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inr", "usd", "other")]
    )


def top_menu_items_per_restaurant(menu_master: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most expensive matched dishes per restaurant (ties: menu_id)."""
    w = Window.partitionBy("r_id").orderBy(F.col("price").desc(), F.col("menu_id").asc())
    return (
        menu_master.where(F.col("price").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("r_id", "rank", "menu_id", "item", "price")
    )


# ------------------------------------------------------------- per user
def _dated_user_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())


def user_order_gaps(orders: DataFrame) -> DataFrame:
    """Per user: ordering days, mean and longest gap between consecutive days."""
    days = _dated_user_orders(orders).select("user_id", "order_date").distinct()
    w = Window.partitionBy("user_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def user_running_spend(orders: DataFrame) -> DataFrame:
    """Per (user, day): the day's spend and cumulative spend through that day."""
    daily = _dated_user_orders(orders).groupBy("user_id", "order_date").agg(
        F.sum("sales_amount").cast("bigint").alias("daily_amount")
    )
    w = Window.partitionBy("user_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_amount", F.sum("daily_amount").over(w).cast("bigint"))


def user_favourite_restaurant(orders: DataFrame) -> DataFrame:
    """Each user's most ordered-from restaurant (ties: smaller id) and its share."""
    pairs = (
        orders.where(F.col("user_id").isNotNull() & F.col("r_id").isNotNull())
        .groupBy("user_id", "r_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = pairs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("r_id"))).alias("best"),
        F.sum("n").alias("total"),
    )
    return best.select(
        "user_id",
        F.col("best.r_id").alias("r_id"),
        (-F.col("best.neg_n")).alias("order_lines"),
        (-F.col("best.neg_n") / F.col("total")).alias("share"),
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Per restaurant: customers, customers seen on two or more days, and the rate."""
    per_customer = (
        orders.where(F.col("r_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("r_id", "user_id")
        .agg(F.count_distinct("order_date").alias("days"))
    )
    return per_customer.groupBy("r_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("days") >= 2, 1)).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def _month_number(c):
    return F.year(c) * 12 + F.month(c)


def first_order_cohort_retention(orders: DataFrame) -> DataFrame:
    """Active users per (first-order month cohort, months since that month)."""
    active = _dated_user_orders(orders).select("user_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "user_id").withColumn(
        "months_since", (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int")
    )
    grid = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return grid.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_users", "cohort_size")


def users_without_orders(users: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Cleaned users whose id appears in no order row."""
    ordering = raw_orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(ordering, "user_id", "left_anti").select("user_id", "name", "email")


# ------------------------------------------------------------- catalogue
def veg_share_per_restaurant(menu_master: DataFrame) -> DataFrame:
    """Per restaurant: vegetarian, non-vegetarian and other matched dishes."""
    flag = F.col("veg_or_non_veg")
    counts = menu_master.groupBy("r_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(flag == "VEG", 1)).alias("veg_items"),
        F.count(F.when(flag == "NON-VEG", 1)).alias("non_veg_items"),
    )
    return counts.select(
        "r_id", "items", "veg_items", "non_veg_items",
        (F.col("items") - F.col("veg_items") - F.col("non_veg_items")).alias("other_items"),
        (F.col("veg_items") / F.col("items")).alias("veg_share"),
    )


def cuisine_pieces(cuisine_col: str = "cuisine"):
    """Single cuisines of a comma-joined list: split, trimmed, empties dropped."""
    pieces = F.transform(F.split(F.col(cuisine_col), ","), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def city_cuisine_counts(restaurant: DataFrame) -> DataFrame:
    """Restaurants per (city, single cuisine), splitting comma-joined lists."""
    exploded = restaurant.select("city", "id", F.explode(cuisine_pieces()).alias("cuisine"))
    return exploded.groupBy("city", "cuisine").agg(F.count_distinct("id").alias("restaurants"))


def price_band_distribution(menu_master: DataFrame, band: int = 100) -> DataFrame:
    """Matched dishes and mean price per (city, ``band``-rupee price band)."""
    priced = menu_master.where(F.col("price").isNotNull())
    return (
        priced.withColumn("price_band", (F.floor(F.col("price") / band) * band).cast("bigint"))
        .groupBy("city", "price_band")
        .agg(F.count(F.lit(1)).alias("items"), F.avg("price").alias("avg_price"))
    )


def rating_cost_correlation_by_city(restaurant: DataFrame) -> DataFrame:
    """Per city: sample Pearson correlation of rating and cost (NULL if undefined).

    Written as covariance over the product of standard deviations with a
    NULL-on-zero division, so a city whose ratings or costs never vary gives
    NULL instead of a division error under ANSI mode.
    """
    pairs = restaurant.where(F.col("rating").isNotNull() & F.col("cost").isNotNull()).select(
        "city", F.col("rating").cast("double").alias("x"), F.col("cost").cast("double").alias("y")
    )
    agg = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return agg.select("city", "pairs", F.when(defined, r).alias("correlation"))


# ------------------------------------------------------------ integrity
def orphan_order_keys(raw_orders: DataFrame, users: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Order keys that match no cleaned user or restaurant, with affected lines.

    Lines are counted per key first, so the anti-join moves one row per key.
    """
    def orphans(key: str, dim: DataFrame, dim_key: str, key_type: str) -> DataFrame:
        counts = raw_orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("order_lines"))
        known = dim.select(F.col(dim_key).alias(key))
        return counts.join(known, key, "left_anti").select(
            F.lit(key_type).alias("key_type"), F.col(key).alias("id"), "order_lines"
        )

    return orphans("user_id", users, "user_id", "user").unionByName(
        orphans("r_id", restaurant, "id", "restaurant")
    )


def orphan_menu_rows(menu: DataFrame, food: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Cleaned menu entries missing from the wide menu table, with the reason."""
    foods = food.select("f_id", F.lit(True).alias("has_food"))
    rests = restaurant.select(F.col("id").alias("r_id"), F.lit(True).alias("has_restaurant"))
    flagged = menu.join(foods, "f_id", "left").join(rests, "r_id", "left")
    reason = (
        F.when(F.col("has_food").isNull() & F.col("has_restaurant").isNull(), "unknown_both")
        .when(F.col("has_food").isNull(), "unknown_food")
        .when(F.col("has_restaurant").isNull(), "unknown_restaurant")
    )
    return flagged.select("menu_id", "r_id", "f_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def menu_preview(menu: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` cleaned menu rows by menu_id, r_id, f_id, price."""
    return preview(menu, ["menu_id", "r_id", "f_id", "price"], n)


def orders_preview(orders: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` cleaned order rows by user_id, r_id, sales_amount (NULLs first)."""
    return preview(orders, ["user_id", "r_id", "sales_amount"], n)


# ----------------------------------------------------------------- SQL
RESTAURANT_PERFORMANCE_SQL = MASTER_CTES + """
SELECT r_id, any_value(restaurant_name) AS restaurant_name, any_value(city) AS city,
       count(*) AS order_lines, CAST(sum(sales_qty) AS BIGINT) AS total_qty,
       CAST(sum(sales_amount) AS BIGINT) AS total_amount, avg(sales_amount) AS avg_amount,
       count(DISTINCT user_id) AS distinct_users, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM complete_master GROUP BY r_id
"""

MENU_PRICE_ANALYSIS_SQL = CLEANED_CTES + """
SELECT cuisine, count(*) AS items, count(price) AS priced_items, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, median(price) AS median_price
FROM menu GROUP BY cuisine
"""

POPULAR_RESTAURANTS_BY_CITY_SQL = MASTER_CTES + """
SELECT city, rank, r_id, restaurant_name, order_lines, total_amount FROM (
  SELECT city, r_id, any_value(restaurant_name) AS restaurant_name, count(*) AS order_lines,
         CAST(sum(sales_amount) AS BIGINT) AS total_amount,
         CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, r_id) AS INTEGER) AS rank
  FROM complete_master WHERE r_id IS NOT NULL GROUP BY city, r_id)
WHERE rank <= 10
"""

CUISINE_PERFORMANCE_SQL = MASTER_CTES + """
SELECT restaurant_cuisine, count(*) AS order_lines, CAST(sum(sales_amount) AS BIGINT) AS total_amount,
       avg(sales_amount) AS avg_amount, count(DISTINCT r_id) AS distinct_restaurants,
       count(DISTINCT user_id) AS distinct_users
FROM complete_master GROUP BY restaurant_cuisine
"""

DEMOGRAPHIC_SPENDING_SQL = CLEANED_CTES + ", orders_users AS (" + """
SELECT o.*, coalesce(u.age, 0) AS age, coalesce(u.gender, 'UNKNOWN') AS gender,
       coalesce(u.occupation, 'Unknown') AS occupation
FROM orders o LEFT JOIN users u ON o.user_id = u.user_id)
SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, occupation,
       count(DISTINCT user_id) AS distinct_users, count(*) AS order_lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_amount, avg(sales_amount) AS avg_amount
FROM orders_users GROUP BY ALL
"""

MONTHLY_REVENUE_BY_CITY_CURRENCY_SQL = MASTER_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, city, currency, count(*) AS order_lines,
       CAST(sum(sales_qty) AS BIGINT) AS total_qty, CAST(sum(sales_amount) AS BIGINT) AS total_amount
FROM complete_master GROUP BY ALL
"""

DAILY_SALES_MOVING_AVERAGE_SQL = CLEANED_CTES + """
, daily AS (SELECT order_date, count(*) AS order_lines, CAST(sum(sales_amount) AS BIGINT) AS total_amount
            FROM orders WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT d.order_date, d.order_lines, d.total_amount,
       (SELECT sum(e.total_amount) FROM daily e
        WHERE e.order_date BETWEEN d.order_date - INTERVAL 6 DAY AND d.order_date) / 7.0 AS moving_avg_7d
FROM daily d
"""

REVENUE_ROLLUP_CITY_RESTAURANT_SQL = MASTER_CTES + """
SELECT 'city_restaurant' AS level, city, r_id, count(*) AS order_lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_amount FROM complete_master GROUP BY city, r_id
UNION ALL
SELECT 'city', city, NULL, count(*), CAST(sum(sales_amount) AS BIGINT) FROM complete_master GROUP BY city
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(sum(sales_amount) AS BIGINT) FROM complete_master
"""

MONTHLY_REVENUE_PIVOT_BY_CURRENCY_SQL = CLEANED_CTES + """
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE currency = 'INR'), 0) AS BIGINT) AS inr,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE currency = 'USD'), 0) AS BIGINT) AS usd,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE currency NOT IN ('INR', 'USD')), 0) AS BIGINT) AS other
FROM orders WHERE order_date IS NOT NULL GROUP BY 1
"""

TOP_MENU_ITEMS_PER_RESTAURANT_SQL = MENU_MASTER_CTES + """
SELECT r_id, rank, menu_id, item, price FROM (
  SELECT r_id, menu_id, item, price,
         CAST(row_number() OVER (PARTITION BY r_id ORDER BY price DESC, menu_id) AS INTEGER) AS rank
  FROM menu_master WHERE price IS NOT NULL)
WHERE rank <= 3
"""

USER_ORDER_GAPS_SQL = CLEANED_CTES + """
, days AS (SELECT DISTINCT user_id, order_date FROM orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
gaps AS (SELECT user_id, order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap FROM days)
SELECT user_id, count(*) AS order_days, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY user_id
"""

USER_RUNNING_SPEND_SQL = CLEANED_CTES + """
, daily AS (SELECT user_id, order_date, CAST(sum(sales_amount) AS BIGINT) AS daily_amount FROM orders
            WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id, order_date)
SELECT user_id, order_date, daily_amount,
       CAST(sum(daily_amount) OVER (PARTITION BY user_id ORDER BY order_date) AS BIGINT) AS running_amount
FROM daily
"""

USER_FAVOURITE_RESTAURANT_SQL = CLEANED_CTES + """
, pairs AS (SELECT user_id, r_id, count(*) AS n FROM orders
            WHERE user_id IS NOT NULL AND r_id IS NOT NULL GROUP BY user_id, r_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, r_id) AS rk,
                  sum(n) OVER (PARTITION BY user_id) AS total FROM pairs)
SELECT user_id, r_id, n AS order_lines, n / total AS share FROM ranked WHERE rk = 1
"""

REPEAT_CUSTOMER_RATE_SQL = CLEANED_CTES + """
, per AS (SELECT r_id, user_id, count(DISTINCT order_date) AS days FROM orders
          WHERE r_id IS NOT NULL AND user_id IS NOT NULL GROUP BY r_id, user_id)
SELECT r_id, count(*) AS customers, count(*) FILTER (WHERE days >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE days >= 2)) / count(*) AS repeat_rate
FROM per GROUP BY r_id
"""

FIRST_ORDER_COHORT_RETENTION_SQL = CLEANED_CTES + """
, active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM orders
             WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
         AS months_since,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohort c USING (user_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""

USERS_WITHOUT_ORDERS_SQL = CLEANED_CTES + """
SELECT user_id, name, email FROM users
WHERE user_id NOT IN (SELECT user_id FROM raw_orders WHERE user_id IS NOT NULL)
"""

VEG_SHARE_PER_RESTAURANT_SQL = MENU_MASTER_CTES + """
SELECT r_id, count(*) AS items, count(*) FILTER (WHERE veg_or_non_veg = 'VEG') AS veg_items,
       count(*) FILTER (WHERE veg_or_non_veg = 'NON-VEG') AS non_veg_items,
       count(*) FILTER (WHERE veg_or_non_veg IS NULL OR veg_or_non_veg NOT IN ('VEG', 'NON-VEG')) AS other_items,
       (count(*) FILTER (WHERE veg_or_non_veg = 'VEG')) / count(*) AS veg_share
FROM menu_master GROUP BY r_id
"""

CITY_CUISINE_COUNTS_SQL = CLEANED_CTES + """
, pieces AS (SELECT city, id, trim(unnest(string_split(cuisine, ',')), ' ') AS cuisine
             FROM restaurant WHERE cuisine IS NOT NULL)
SELECT city, cuisine, count(DISTINCT id) AS restaurants FROM pieces WHERE cuisine <> '' GROUP BY city, cuisine
"""

PRICE_BAND_DISTRIBUTION_SQL = MENU_MASTER_CTES + """
SELECT city, CAST(floor(price / 100) * 100 AS BIGINT) AS price_band, count(*) AS items, avg(price) AS avg_price
FROM menu_master WHERE price IS NOT NULL GROUP BY 1, 2
"""

RATING_COST_CORRELATION_BY_CITY_SQL = CLEANED_CTES + """
SELECT city, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_samp(CAST(rating AS DOUBLE)) > 0 AND var_samp(CAST(cost AS DOUBLE)) > 0
            THEN corr(CAST(rating AS DOUBLE), CAST(cost AS DOUBLE)) END AS correlation
FROM restaurant WHERE rating IS NOT NULL AND cost IS NOT NULL GROUP BY city
"""

ORPHAN_ORDER_KEYS_SQL = CLEANED_CTES + """
SELECT 'user' AS key_type, user_id AS id, count(*) AS order_lines FROM raw_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'restaurant', r_id, count(*) FROM raw_orders
WHERE r_id IS NOT NULL AND r_id NOT IN (SELECT id FROM restaurant) GROUP BY r_id
"""

ORPHAN_MENU_ROWS_SQL = CLEANED_CTES + """
SELECT menu_id, r_id, f_id,
       CASE WHEN f_id NOT IN (SELECT f_id FROM food) AND r_id NOT IN (SELECT id FROM restaurant) THEN 'unknown_both'
            WHEN f_id NOT IN (SELECT f_id FROM food) THEN 'unknown_food'
            ELSE 'unknown_restaurant' END AS reason
FROM menu
WHERE f_id NOT IN (SELECT f_id FROM food) OR r_id NOT IN (SELECT id FROM restaurant)
"""

MENU_PREVIEW_SQL = CLEANED_CTES + """
SELECT menu_id, r_id, f_id, price FROM menu ORDER BY menu_id, r_id, f_id, price LIMIT 5
"""

ORDERS_PREVIEW_SQL = CLEANED_CTES + """
SELECT user_id, r_id, sales_amount FROM orders
ORDER BY user_id NULLS FIRST, r_id NULLS FIRST, sales_amount NULLS FIRST LIMIT 5
"""

ROW_COUNT_AUDIT_SQL = MASTER_CTES + """
SELECT 'food' AS "table", count(*) AS rows FROM food
UNION ALL SELECT 'restaurant', count(*) FROM restaurant
UNION ALL SELECT 'menu', count(*) FROM menu
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'menu_restaurant_master', count(*) FROM menu m
  JOIN food f ON m.f_id = f.f_id JOIN restaurant r ON m.r_id = r.id
UNION ALL SELECT 'orders_users_master', count(*) FROM orders o LEFT JOIN users u ON o.user_id = u.user_id
UNION ALL SELECT 'complete_master_table', count(*) FROM complete_master
"""

KEY_CARDINALITY_AUDIT_SQL = CLEANED_CTES + """
SELECT 'orders' AS "table", 'user_id' AS "column", count(*) AS distinct_keys FROM (SELECT DISTINCT user_id FROM orders)
UNION ALL SELECT 'users', 'user_id', count(*) FROM (SELECT DISTINCT user_id FROM users)
UNION ALL SELECT 'orders', 'r_id', count(*) FROM (SELECT DISTINCT r_id FROM orders)
UNION ALL SELECT 'restaurant', 'id', count(*) FROM (SELECT DISTINCT id FROM restaurant)
"""


def restaurant_co_customer_similarity(raw_orders: DataFrame, top: int = 5, pairs_per_task: int | None = None
                                      ) -> DataFrame:
    """For each restaurant, the ``top`` partners whose customer sets overlap it most.

    Shared customers come from the blocked sparse product in
    :mod:`tiffin.operators.cooccurrence` (never a list of all pairs);
    Jaccard = shared / (customers of both - shared).  Ranked by Jaccard
    descending, then partner id.
    """
    from tiffin.operators.cooccurrence import PAIRS_PER_TASK, shared_members

    links = raw_orders.where(F.col("r_id").isNotNull() & F.col("user_id").isNotNull()).select("r_id", "user_id")
    nearest = shared_members(links, "r_id", "user_id", pairs_per_task or PAIRS_PER_TASK, top=top)
    return nearest.select(
        F.col("a").alias("r_id"), "rank", F.col("b").alias("other_r_id"), F.col("shared").alias("shared_customers"),
        (F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))).alias("jaccard"),
    )


RESTAURANT_CO_CUSTOMER_SIMILARITY_SQL = """
WITH links AS (SELECT DISTINCT r_id, user_id FROM raw_orders WHERE r_id IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT r_id, count(*) AS n FROM links GROUP BY r_id),
shared AS (SELECT x.r_id AS r_id, y.r_id AS other_r_id, count(*) AS shared_customers
           FROM links x JOIN links y ON x.user_id = y.user_id AND x.r_id <> y.r_id GROUP BY 1, 2),
scored AS (SELECT s.*, s.shared_customers / (a.n + b.n - s.shared_customers) AS jaccard
           FROM shared s JOIN sizes a ON a.r_id = s.r_id JOIN sizes b ON b.r_id = s.other_r_id)
SELECT r_id, rank, other_r_id, shared_customers, jaccard FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY r_id ORDER BY jaccard DESC, other_r_id) AS INTEGER) AS rank
  FROM scored)
WHERE rank <= 5
"""


def restaurant_monthly_growth(orders: DataFrame) -> DataFrame:
    """Per restaurant and month: revenue, the previous calendar month's revenue, growth.

    Months are aggregated first; the previous month is found by joining each
    (restaurant, month) to the same restaurant one month earlier, so no
    ordering over the whole timeline is needed.  ``prev_amount`` is 0 when the
    restaurant had no lines that month; ``growth`` is NULL when it is 0.
    """
    monthly = (
        orders.where(F.col("r_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("r_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").cast("bigint").alias("total_amount"))
    )
    previous = monthly.select(
        "r_id", F.add_months("month", 1).alias("month"), F.col("total_amount").alias("prev_amount")
    )
    joined = monthly.join(previous, ["r_id", "month"], "left").withColumn(
        "prev_amount", F.coalesce(F.col("prev_amount"), F.lit(0)).cast("bigint")
    )
    growth = F.when(F.col("prev_amount") != 0,
                    (F.col("total_amount") - F.col("prev_amount")) / F.col("prev_amount"))
    return joined.select("r_id", "month", "order_lines", "total_amount", "prev_amount", growth.alias("growth"))


def currency_mix_by_city(orders: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Per city and currency: order lines, revenue and the currency's share of the city's lines.

    The city totals come from a window over the (city, currency) aggregate,
    which has one row per currency in a city.
    """
    per = orders.groupBy("r_id", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("amount")
    )
    mix = with_restaurant(per, restaurant, city="city").groupBy("city", "currency").agg(
        F.sum("lines").alias("order_lines"), F.sum("amount").cast("bigint").alias("total_amount")
    )
    city_lines = F.sum("order_lines").over(Window.partitionBy("city"))
    return mix.withColumn("line_share", F.col("order_lines") / city_lines)


RESTAURANT_MONTHLY_GROWTH_SQL = MASTER_CTES + """
, monthly AS (SELECT r_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS order_lines,
                     CAST(sum(sales_amount) AS BIGINT) AS total_amount
              FROM complete_master WHERE r_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT m.r_id, m.month, m.order_lines, m.total_amount, CAST(coalesce(p.total_amount, 0) AS BIGINT) AS prev_amount,
       CASE WHEN coalesce(p.total_amount, 0) <> 0
            THEN (m.total_amount - p.total_amount) / p.total_amount END AS growth
FROM monthly m LEFT JOIN monthly p ON p.r_id = m.r_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month
"""

CURRENCY_MIX_BY_CITY_SQL = MASTER_CTES + """
SELECT city, currency, count(*) AS order_lines, CAST(sum(sales_amount) AS BIGINT) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS line_share
FROM complete_master GROUP BY city, currency
"""
