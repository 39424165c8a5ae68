"""Estimates within their error bounds, models above their quality bars,
components equal to a union-find, all on the shared test data."""

import datetime
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tiffin.jobs.common import Cleaned
from tiffin.operators.graph import bipartite_components, component_sizes
from tiffin.operators.sketches import sample_lines, unit_hash
from tiffin.plans import estimates


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_within_bounds(spark, sf):
    c = Cleaned(spark, sf)
    raw = c.raw.orders
    got = {r[0]: r[1] for r in estimates.approx_distinct_users_per_restaurant(raw).collect()}
    exact = {r[0]: r[1] for r in raw.where(F.col("r_id").isNotNull()).groupBy("r_id")
             .agg(F.count_distinct("user_id")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v if v else float(got[k] != 0) for k, v in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark, sf):
    menu = Cleaned(spark, sf).menu
    q = {r["cuisine"]: r for r in estimates.approx_price_quantiles_per_cuisine(menu).collect()}
    prices = defaultdict(list)
    for r in menu.where(F.col("price").isNotNull()).select("cuisine", "price").collect():
        prices[r[0]].append(r[1])
    for cuisine, values in prices.items():
        values.sort()
        n = len(values)
        assert q[cuisine]["items"] == n
        for col, p in estimates.QUARTILES_AND_P90.items():
            v = q[cuisine][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(pos - p * n) <= 0.01 * n + 1 for pos in positions), (cuisine, col)


def test_heavy_hitters_exact(spark, sf):
    raw = Cleaned(spark, sf).raw.orders.where(F.col("r_id").isNotNull())
    n = raw.count()
    got = {r[0]: r[1] for r in estimates.approx_top_restaurants(raw).collect()}
    exact = {r[0]: r[1] for r in raw.groupBy("r_id").count().collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(exact[k] - v) <= 0.001 * n for k, v in got.items())


def test_sample_is_reproducible_wherever_the_input_lies(spark, sf, scratch_dir):
    orders = Cleaned(spark, sf).raw.orders
    orders.repartition(7).write.parquet(f"{scratch_dir}/moved")
    moved = spark.read.parquet(f"{scratch_dir}/moved")
    def rows(df):
        return sorted(map(str, df.collect()))

    a, b, c = (rows(sample_lines(df, 0.1, seed)) for df, seed in ((orders, 3), (moved, 3), (orders, 4)))
    assert a == b != c
    # The same draw with every row numbered among its copies.
    copies = orders.groupBy(orders.columns).count().withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    assert copies.where("_copy > 1").count() > 0
    assert rows(copies.where(unit_hash(["serial_no", "_copy"], 3) < 0.1).select(orders.columns)) == a
    n = orders.count()
    assert abs(len(a) - 0.1 * n) <= 3 * (n * 0.1 * 0.9) ** 0.5 + 1


def test_components_match_union_find(spark):
    # Made-up edges: two communities, one isolated pair, a repeated edge.
    edges = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, 13), (6, 13), (6, 14), (7, 14), (1, 10)]
    df = spark.createDataFrame(edges, "u bigint, r bigint")
    left, right = bipartite_components(df, "u", "r")
    got = {r[0]: r[1] for r in left.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5}
    sizes = {r[0]: (r[1], r[2]) for r in component_sizes(left, right).collect()}
    assert sizes == {1: (3, 2), 4: (1, 1), 5: (3, 2)}
