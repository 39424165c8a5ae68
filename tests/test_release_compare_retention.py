"""Anonymised order lines, comparison of two outputs, and predictions for ordering users."""

import collections
import datetime
import hashlib
import hmac
import os

import pytest

from tiffin.jobs import io, transform
from tiffin.plans import retention

SECRET = "made up for the test"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_release_hides_rare_profiles_and_user_ids(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    lines = [r.asDict() for r in transform.complete_master_table(spark, root).collect()]

    def profile(r):
        return r["gender"], r["age"] // 10 * 10, r["occupation"]

    users = collections.defaultdict(set)
    for r in lines:
        users[profile(r)].update({r["user_id"]} - {None})
    expected = collections.Counter()
    for r in lines:
        shown = profile(r) if len(users[profile(r)]) >= 5 else (None, None, None)
        key = None if r["user_id"] is None else hmac.new(
            SECRET.encode(), str(r["user_id"]).encode(), hashlib.sha256).hexdigest()
        expected[r["order_date"], r["sales_qty"], r["sales_amount"], r["currency"], key, *shown, r["r_id"],
                 r["restaurant_name"], r["city"], r["restaurant_cuisine"]] += 1
    released = io.anonymised_order_release(spark, root, secret=SECRET)
    assert released.columns == ["order_date", "sales_qty", "sales_amount", "currency", "user_key", "gender", "age_band",
                                "occupation", "r_id", "restaurant_name", "city", "restaurant_cuisine"]
    assert collections.Counter(tuple(r) for r in released.collect()) == expected


def test_release_without_secret_uses_a_new_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    keys = [{r[0] for r in io.anonymised_order_release(spark, root).select("user_key").distinct().collect()} - {None}
            for _ in range(2)]
    assert keys[0] and not keys[0] & keys[1]


def test_reorder_prediction_without_both_answers(spark):
    schema = "user_id bigint, order_date string"
    day = datetime.date(2020, 10, 3)
    assert retention.user_reorder_prediction(spark.createDataFrame([], schema), day).count() == 0
    one = spark.createDataFrame([(1, "2020-01-01"), (None, "2020-01-01"), (2, "n/a"), (3, "2020-10-03")], schema)
    assert [tuple(r) for r in retention.user_reorder_prediction(one, day).collect()] == [(1, 0.0)]
