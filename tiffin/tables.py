"""Table descriptions: declared schemas, keys, layers and database layouts.

Each table is described once here; scans, writes, contract checks and the
publish step all read these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs
# Declared schemas of the five exports, in file column order.  Ids are 64-bit.
RAW_SCHEMAS: dict[str, str] = {
    "raw_food": "serial_no bigint, f_id string, item string, veg_or_non_veg string",
    "raw_restaurant": (
        "serial_no bigint, id bigint, name string, city string, rating string, "
        "rating_count string, cost string, cuisine string, lic_no string, link string, "
        "address string, menu string"
    ),
    "raw_menu": "serial_no bigint, menu_id string, r_id bigint, f_id string, cuisine string, price double",
    "raw_users": (
        "serial_no bigint, user_id bigint, name string, email string, password string, age int, "
        "gender string, marital_status string, occupation string, monthly_income string, "
        "educational_qualifications string, family_size int"
    ),
    "raw_orders": (
        "serial_no bigint, order_date string, sales_qty int, sales_amount int, currency string, "
        "user_id bigint, r_id bigint"
    ),
}

# Natural key of each catalogue export (orders have none).
RAW_KEYS: dict[str, str] = {
    "raw_food": "f_id",
    "raw_restaurant": "id",
    "raw_menu": "menu_id",
    "raw_users": "user_id",
}

# Short names used for the cleaned tables and in audits.
CATALOGUES = {"food": "raw_food", "restaurant": "raw_restaurant", "menu": "raw_menu", "users": "raw_users"}


def raw_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(RAW_SCHEMAS[name])


# ----------------------------------------------------------- stored layers
STAGE1 = ("food", "restaurant", "menu", "users", "orders")
STAGE2 = ("menu_restaurant_master", "orders_users_master", "complete_master_table")
STAGE3 = (
    "restaurant_menu_summary",
    "food_metadata",
    "restaurant_metadata",
    "user_behavior_summary",
    "city_restaurant_summary",
)
LAYERS = {"stage1": STAGE1, "stage2": STAGE2, "stage3": STAGE3}


# ------------------------------------------------------ database contracts
@dataclass(frozen=True)
class TableContract:
    """Declared database layout of one published table.

    ``columns`` is an ordered list of (name, Spark type, database type);
    ``max_lengths`` maps text columns to their VARCHAR limit.
    """

    name: str
    columns: tuple[tuple[str, str, str], ...]
    primary_key: str | None = None
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    def ddl(self, portable: bool = False) -> str:
        """CREATE TABLE statement; ``portable`` maps arrays and TEXT to CLOB-like text."""
        parts = []
        for name, _, db_type in self.columns:
            if portable:
                db_type = {"TEXT": "VARCHAR(32000)", "TEXT[]": "VARCHAR(32000)", "FLOAT": "DOUBLE"}.get(
                    db_type, db_type
                )
            suffix = " NOT NULL PRIMARY KEY" if portable and name == self.primary_key else (
                " PRIMARY KEY" if name == self.primary_key else ""
            )
            parts.append(f"{name} {db_type}{suffix}")
        return f"CREATE TABLE {self.name} ({', '.join(parts)})"


_ORDER_COLUMNS = (
    ("order_date", "date", "DATE"),
    ("sales_qty", "int", "INTEGER"),
    ("sales_amount", "int", "INTEGER"),
    ("currency", "string", "VARCHAR(10)"),
    ("user_id", "bigint", "BIGINT"),
)
_USER_COLUMNS = (
    ("user_name", "string", "TEXT"),
    ("email", "string", "TEXT"),
    ("age", "int", "INTEGER"),
    ("gender", "string", "VARCHAR(20)"),
    ("marital_status", "string", "TEXT"),
    ("occupation", "string", "TEXT"),
    ("monthly_income", "int", "INTEGER"),
)
_RESTAURANT_COLUMNS = (
    ("rating", "double", "FLOAT"),
    ("rating_count", "int", "INTEGER"),
    ("restaurant_avg_cost", "int", "INTEGER"),
    ("restaurant_cuisine", "string", "TEXT"),
    ("lic_no", "string", "TEXT"),
    ("link", "string", "TEXT"),
)
_MENU_COLUMNS = (
    ("menu_id", "string", "VARCHAR(50)"),
    ("f_id", "string", "VARCHAR(50)"),
    ("menu_cuisine", "string", "TEXT"),
    ("price", "double", "DOUBLE PRECISION"),
    ("item", "string", "TEXT"),
    ("veg_or_non_veg", "string", "VARCHAR(20)"),
)

CONTRACTS: dict[str, TableContract] = {
    "complete_master_table": TableContract(
        "complete_master_table",
        _ORDER_COLUMNS
        + _USER_COLUMNS
        + (("r_id", "bigint", "BIGINT"), ("restaurant_name", "string", "TEXT"), ("city", "string", "TEXT"))
        + _RESTAURANT_COLUMNS
        + _MENU_COLUMNS,
        max_lengths={"currency": 10, "gender": 20, "menu_id": 50, "f_id": 50, "veg_or_non_veg": 20},
    ),
    "menu_restaurant_master": TableContract(
        "menu_restaurant_master",
        (
            ("menu_id", "string", "VARCHAR(50)"),
            ("r_id", "bigint", "BIGINT"),
            ("f_id", "string", "VARCHAR(50)"),
            ("menu_cuisine", "string", "TEXT"),
            ("price", "double", "DOUBLE PRECISION"),
            ("item", "string", "TEXT"),
            ("veg_or_non_veg", "string", "VARCHAR(20)"),
            ("restaurant_name", "string", "TEXT"),
            ("city", "string", "TEXT"),
            ("rating", "float", "FLOAT"),
            ("rating_count", "int", "INTEGER"),
            ("restaurant_avg_cost", "int", "INTEGER"),
            ("restaurant_cuisine", "string", "TEXT"),
            ("lic_no", "string", "TEXT"),
            ("link", "string", "TEXT"),
        ),
        max_lengths={"menu_id": 50, "f_id": 50, "veg_or_non_veg": 20},
    ),
    "orders_users_master": TableContract(
        "orders_users_master",
        _ORDER_COLUMNS + (("r_id", "bigint", "BIGINT"),) + _USER_COLUMNS,
        max_lengths={"currency": 10, "gender": 20},
    ),
    "food_metadata": TableContract(
        "food_metadata",
        (("f_id", "string", "VARCHAR(50)"), ("item", "string", "TEXT"), ("veg_or_non_veg", "string", "VARCHAR(20)")),
        primary_key="f_id",
        max_lengths={"f_id": 50, "veg_or_non_veg": 20},
    ),
    "restaurant_metadata": TableContract(
        "restaurant_metadata",
        (
            ("id", "bigint", "BIGINT"),
            ("name", "string", "TEXT"),
            ("city", "string", "TEXT"),
            ("rating", "float", "FLOAT"),
            ("rating_count", "int", "INTEGER"),
            ("cost", "int", "INTEGER"),
            ("cuisine", "string", "TEXT"),
            ("lic_no", "string", "TEXT"),
        ),
        primary_key="id",
    ),
    "restaurant_menu_summary": TableContract(
        "restaurant_menu_summary",
        (
            ("r_id", "bigint", "BIGINT"),
            ("menu_ids", "array<string>", "TEXT[]"),
            ("avg_menu_price", "double", "FLOAT"),
            ("total_menu_items", "bigint", "BIGINT"),
        ),
        primary_key="r_id",
    ),
    "city_restaurant_summary": TableContract(
        "city_restaurant_summary",
        (
            ("city", "string", "TEXT"),
            ("total_restaurants", "bigint", "BIGINT"),
            ("avg_city_rating", "double", "FLOAT"),
            ("avg_city_cost", "double", "FLOAT"),
            ("available_cuisines", "array<string>", "TEXT[]"),
        ),
        primary_key="city",
    ),
    "user_behavior_summary": TableContract(
        "user_behavior_summary",
        (
            ("user_id", "bigint", "BIGINT"),
            ("name", "string", "TEXT"),
            ("age", "int", "INTEGER"),
            ("gender", "string", "TEXT"),
            ("occupation", "string", "TEXT"),
            ("total_spent", "bigint", "BIGINT"),
            ("total_orders", "bigint", "BIGINT"),
            ("avg_order_value", "double", "FLOAT"),
            ("unique_restaurants", "bigint", "BIGINT"),
            ("last_order_date", "date", "DATE"),
            ("first_order_date", "date", "DATE"),
        ),
    ),
}

# Publish manifest: (table, layer, write mode).  Masters are appended, the
# lookup and summary tables replaced.  restaurant_performance and
# menu_price_analysis are only present when a run stored them.
PUBLISH_MANIFEST: tuple[tuple[str, str, str], ...] = (
    ("complete_master_table", "stage2", "append"),
    ("menu_restaurant_master", "stage2", "append"),
    ("orders_users_master", "stage2", "append"),
    ("food_metadata", "stage3", "overwrite"),
    ("restaurant_metadata", "stage3", "overwrite"),
    ("restaurant_menu_summary", "stage3", "overwrite"),
    ("user_behavior_summary", "stage3", "overwrite"),
    ("restaurant_performance", "stage3", "overwrite"),
    ("city_restaurant_summary", "stage3", "overwrite"),
    ("menu_price_analysis", "stage3", "overwrite"),
)
