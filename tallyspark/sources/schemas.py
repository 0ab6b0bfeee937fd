"""Declared columns of the raw sources, in declared order.

Sources are read by name and these columns are selected, so a scan never
reads more than the models need and a missing column fails the read.
"""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("status", StringType()),
    ("amount_cents", LongType()),
    ("discount_cents", LongType()),
    ("channel", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

RAW_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("plan", StringType()),
    ("created_at", TimestampType()),
)

RAW_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("unit_price_cents", LongType()),
    ("is_active", StringType()),
)

# Change extracts: the order columns plus the record and batch identity.
RAW_ORDER_CHANGES = _schema(
    ("change_id", LongType()),
    ("batch_id", LongType()),
    ("extracted_at", TimestampType()),
    *[(f.name, f.dataType) for f in RAW_ORDERS.fields],
)

# Typed product seed: the flag is a real boolean once loaded.
SEED_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("unit_price_cents", LongType()),
    ("is_active", BooleanType()),
)
