"""A small hand-written export (odd rows included) run from CSV through every table."""

import datetime as dt
import zipfile

import pytest
from tiffin.plans import cleaning, marts
from tiffin.sources.csv import csv_scan
from tiffin.tables import RAW_SCHEMAS

AS_OF = dt.date(2025, 1, 1)

# Made-up exports for the test; the spaces inside the text are deliberate.
FILES = {
    "raw_food": """,f_id,item,veg_or_non_veg
0,fd0, Lentil Soup ,veg
1,fd1,Fish Curry, Non-veg
2,fd0,Later Copy,Non-veg
3,,No Key,Veg
4,fd2,Flatbread,
""",
    "raw_restaurant": """,id,name,city,rating,rating_count,cost,cuisine,lic_no,link,address,menu
0,1, Blue Door ,Alpha ,4.5,50+ ratings,Rs 200, Thai,L1,u1,a1,m1
1,2,Red Lamp,Alpha,--,Too Few Ratings,Rs 400,"Thai,Cafe",L2,u2,a2,m2
2,3,Green Step,,3.5,1K+ ratings,,,,u3,a3,m3
3,1,Later Copy,Beta,1.0,9,9,Cafe,L9,u9,a9,m9
4,x,Bad Key,Beta,2.0,9,9,Cafe,L8,u8,a8,m8
""",
    "raw_menu": """,menu_id,r_id,f_id,cuisine,price
0,mn0,1,fd0, Thai ,100.0
1,mn1,1,fd1,Thai,-50
2,mn2,1,fd9,Thai,Rs 80
3,mn3,9,fd0,Cafe,30.5
4,mn4,,fd0,Cafe,10
5,mn4,2,fd0,Cafe,20
6,mn5,2,fd2,Cafe,10000000
""",
    "raw_users": """,user_id,name,email,password,Age,Gender,Marital Status,Occupation,Monthly Income,Educational Qualifications,Family Size
0,10, Ash ,ASH@Example.com ,pw,30, female,Single ,Student,"Rs 12,000",Graduate,3
1,11,,b@example.com,pw,,,Married,,10001 to 25000,School,2
2,12,Cy,c@example.com,pw,41,Male,Single,Clerk,25001 to 50000,School,1
3,10,Later Copy,z@example.com,pw,99,Male,Single,Clerk,1,School,1
""",
    "raw_orders": """,order_date,sales_qty,sales_amount,currency,user_id,r_id
0,2024-01-15,2,700,inr ,10,1
1,2024-01-15,2,700,inr ,10,1
2,,-3,-1,,10,2
3,15/01/2024,0,100,usd,11,9
4,2024-02-01,,50.5,INR,99,1.0
5,2024-03-01,1,10,INR,,3
""",
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    raw = {}
    for name, text in FILES.items():
        path = root / f"{name}.csv"
        path.write_text(text, encoding="utf-8")
        raw[name] = csv_scan(spark, str(path), RAW_SCHEMAS[name])
    cleaned = {
        "food": cleaning.clean_food(raw["raw_food"]),
        "restaurant": cleaning.clean_restaurant(raw["raw_restaurant"]),
        "menu": cleaning.clean_menu(raw["raw_menu"]),
        "users": cleaning.clean_users(raw["raw_users"]),
        "orders": cleaning.clean_orders(raw["raw_orders"], AS_OF),
    }
    return raw, cleaned


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_clean_food(golden):
    _, c = golden
    assert rows(c["food"], "f_id", "item", "veg_or_non_veg") == sorted(
        [("fd0", "Lentil Soup", "VEG"), ("fd1", "Fish Curry", "NON-VEG"), ("fd2", "Flatbread", None)], key=repr)


def test_clean_restaurant(golden):
    _, c = golden
    got = rows(c["restaurant"], "id", "name", "city", "rating", "rating_count", "cost")
    assert got == sorted([(1, "Blue Door", "Alpha", 4.5, 50, 200), (2, "Red Lamp", "Alpha", None, None, 400),
                          (3, "Green Step", None, 3.5, 1, None)], key=repr)


def test_clean_menu_loses_incomplete_survivor(golden):
    _, c = golden
    assert rows(c["menu"], "menu_id", "price") == sorted(
        [("mn0", 100.0), ("mn1", 50.0), ("mn2", 0.0), ("mn3", 30.5), ("mn5", 10000000.0)], key=repr)


def test_clean_users(golden):
    _, c = golden
    got = rows(c["users"], "user_id", "name", "email", "gender", "monthly_income")
    assert got == sorted([(10, "Ash", "ash@example.com", "FEMALE", 12000), (11, None, "b@example.com", None, 1000125000),
                          (12, "Cy", "c@example.com", "MALE", None)], key=repr)
    assert "password" not in c["users"].columns


def test_clean_orders(golden):
    _, c = golden
    got = rows(c["orders"], "order_date", "sales_qty", "sales_amount", "currency", "user_id", "r_id")
    d = dt.date
    assert got == sorted([
        (d(2024, 1, 15), 2, 700, "INR", 10, 1), (d(2024, 1, 15), 2, 700, "INR", 10, 1),
        (AS_OF, 1, 0, "INR", 10, 2), (None, 0, 100, "USD", 11, 9),
        (d(2024, 2, 1), 1, 0, "INR", 99, None), (d(2024, 3, 1), 1, 10, "INR", None, 3),
    ], key=repr)


def test_masters(golden):
    _, c = golden
    menu_master = marts.menu_restaurant_master(c["menu"], c["food"], c["restaurant"])
    assert sorted(r[0] for r in menu_master.select("menu_id").collect()) == ["mn0", "mn1", "mn5"]
    ou = marts.orders_users_master(c["orders"], c["users"])
    assert rows(ou, "user_id", "user_name") == sorted(
        [(10, "Ash")] * 3 + [(11, "Unknown User"), (99, "Unknown User"), (None, "Unknown User")], key=repr)
    cm = marts.complete_master_table(ou, c["restaurant"])
    assert rows(cm, "r_id", "restaurant_name", "city", "rating") == sorted(
        [(1, "Blue Door", "Alpha", 4.5)] * 2 + [(2, "Red Lamp", "Alpha", 0.0), (3, "Green Step", "Unknown City", 3.5),
                                                (9, "Unknown Restaurant", "Unknown City", 0.0),
                                                (None, "Unknown Restaurant", "Unknown City", 0.0)], key=repr)


def test_summaries(golden):
    _, c = golden
    rms = rows(marts.restaurant_menu_summary(c["menu"]), "r_id", "menu_ids", "avg_menu_price", "total_menu_items")
    assert rms == sorted([(1, ["mn0", "mn1", "mn2"], 50.0, 3), (2, ["mn5"], 10000000.0, 1), (9, ["mn3"], 30.5, 1)],
                         key=repr)
    ubs = {r[0]: tuple(r[1:]) for r in marts.user_behavior_summary(c["orders"], c["users"]).select(
        "user_id", "name", "total_spent", "total_orders", "avg_order_value", "unique_restaurants",
        "last_order_date", "first_order_date").collect()}
    assert ubs[10][:3] == ("Ash", 1400, 5) and ubs[10][3] == pytest.approx(1400 / 3)
    assert ubs[10][4:] == (2, AS_OF, dt.date(2024, 1, 15))
    assert ubs[11] == ("Unknown", 100, 0, 100.0, 1, None, None)
    assert ubs[99] == ("Unknown", 0, 1, 0.0, 0, dt.date(2024, 2, 1), dt.date(2024, 2, 1))
    assert ubs[None] == ("Unknown", 10, 1, 10.0, 1, dt.date(2024, 3, 1), dt.date(2024, 3, 1))
    city = rows(marts.city_restaurant_summary(c["restaurant"]), "city", "total_restaurants", "avg_city_rating",
                "avg_city_cost", "available_cuisines")
    assert city == sorted([("Alpha", 2, 4.5, 300.0, ["Thai", "Thai,Cafe"]), (None, 1, 3.5, None, [])], key=repr)
