"""Declared schemas of the raw extracts and a loader for them.

Reading under a declared schema keeps the column types stable whatever the
files hold, and spares Spark a schema inference pass over the footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_LONG = T.LongType()
_STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_PRODUCTS = _schema(
    ("id", _LONG), ("name", _STR), ("brand", _STR), ("category", _STR),
    ("department", _STR), ("sku", _STR), ("cost", T.DecimalType(18, 4)),
    ("retail_price", T.DecimalType(18, 2)),
)

SHOP_USERS = _schema(
    ("id", _LONG), ("first_name", _STR), ("last_name", _STR), ("email", _STR),
    ("age", _LONG), ("gender", _STR), ("country", _STR), ("traffic_source", _STR),
    ("created_at", _TS),
)

SHOP_ORDERS = _schema(
    ("order_id", _LONG), ("user_id", _LONG), ("status", _STR), ("gender", _STR),
    ("created_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS),
    ("returned_at", _TS), ("num_of_item", _LONG),
)

SHOP_ORDER_ITEMS = _schema(
    ("id", _LONG), ("order_id", _LONG), ("user_id", _LONG), ("product_id", _LONG),
    ("status", _STR), ("created_at", _TS), ("sale_price", T.DecimalType(18, 2)),
)

BANK_TRANSACTIONS = _schema(
    ("transaction_id", _STR), ("customer_id", _STR), ("customer_dob", _STR),
    ("cust_gender", _STR), ("cust_location", _STR),
    ("cust_account_balance", T.DecimalType(18, 2)), ("transaction_date", T.DateType()),
    ("transaction_time", _LONG), ("transaction_amount_inr", T.DecimalType(18, 2)),
)

CHURN_CUSTOMERS = _schema(
    ("row_number", _LONG), ("customer_id", _LONG), ("surname", _STR),
    ("credit_score", _LONG), ("geography", _STR), ("gender", _STR), ("age", _LONG),
    ("tenure", _LONG), ("balance", T.DoubleType()), ("num_of_products", _LONG),
    ("has_cr_card", T.IntegerType()), ("is_active_member", T.IntegerType()),
    ("estimated_salary", T.DoubleType()), ("exited", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "shop_products": SHOP_PRODUCTS,
    "shop_users": SHOP_USERS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "bank_transactions": BANK_TRANSACTIONS,
    "churn_customers": CHURN_CUSTOMERS,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``source_dir`` under its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))
