"""Table-driven cases for the column cleaning rules, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiffin import functions as R

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def _apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def test_trim_keeps_tabs_and_nbsp(session):
    got = _apply(session, R.trim_text, ["  a b  ", "\ta\t", " x ", None, ""])
    assert got == ["a b", "\ta\t", " x ", None, ""]


def test_upper_and_lower(session):
    assert _apply(session, R.upper_code, [" veg ", "Non-veg ", None]) == ["VEG", "NON-VEG", None]
    assert _apply(session, R.lower_email, [" ASH@Example.com ", None]) == ["ash@example.com", None]


def test_decimal_from_text(session):
    got = _apply(session, R.decimal_from_text, ["4.1", "--", "NEW", "3.9/5", "1.2.3", "", None, ".5"])
    assert got[0] == pytest.approx(4.1, rel=1e-6)
    assert got[1:3] == [None, None]
    assert got[3] == pytest.approx(3.95, rel=1e-6)
    assert got[4:7] == [None, None, None]
    assert got[7] == pytest.approx(0.5)


def test_integer_from_text(session):
    got = _apply(session, R.integer_from_text, [
        "Too Few Ratings", "1K+ ratings", "₹ 1,200", "₹ 349.50", "10001 to 25000",
        "25001 to 50000", "Below Rs.10000", "Rs 59,000", None, "99999999999",
    ])
    assert got == [None, 1, 1200, 34950, 1000125000, None, 10000, 59000, None, None]


def test_repair_price(session):
    got = _apply(session, R.repair_price, [None, -450.0, 0.0, float("nan"), float("inf"), float("-inf"), 1.0e7, 1e-4],
                 "double")
    assert got == [0.0, 450.0, 0.0, None, None, None, 1.0e7, 1e-4]


def test_default_if_negative(session):
    assert _apply(session, lambda c: R.default_if_negative(c, 1), [None, -1, 0, 5], "int") == [1, 1, 0, 5]


def test_date_or_default(session):
    got = _apply(session, lambda c: R.date_or_default(c, AS_OF), [
        "2024-01-15", None, "", "   ", "n/a", "15/01/2020", "2019-3-7", " 2019-01-05", "2019-02-30", "2020-02-29",
    ])
    assert got == [dt.date(2024, 1, 15), AS_OF, AS_OF, AS_OF, None, None, None, None, None, dt.date(2020, 2, 29)]


def test_code_or_default(session):
    got = _apply(session, lambda c: R.code_or_default(c, "INR"), [None, " ", "", "inr ", " usd", "Inr"])
    assert got == ["INR", "INR", "INR", "INR", "USD", "INR"]


def test_fill_default_keeps_empty(session):
    assert _apply(session, lambda c: R.fill_default(c, "Unknown"), [None, "", "x"]) == ["Unknown", "", "x"]


def test_normal_form(session):
    got = _apply(session, R.normal_form, ["  Blue   Door ", "BLUE\tdoor", "Café  X", None, "\u00a0Red\u00a0 Lamp"])
    assert got == ["blue door", "blue door", "café x", None, "red lamp"]
