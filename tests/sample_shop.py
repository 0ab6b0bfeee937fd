"""A tiny hand-written shop (12 orders, 6 customers, 5 products), invented for tests.

Every order falls on its own day; the expected values in the tests were
derived by hand from these rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tallyspark.sources.catalog import Source, SourceConfig
from tallyspark.sources.schemas import RAW_CUSTOMERS, RAW_ORDER_CHANGES, RAW_ORDERS, RAW_PRODUCTS


def ts(s: str | None):
    return None if s is None else datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


ORDERS = [
    ("ord_001", "cus_001", "pro_001", "delivered", 8999, 500, "organic", "2025-01-03 10:00:00", "2025-01-05 14:00:00"),
    ("ord_002", "cus_002", "pro_003", "delivered", 12999, 0, "paid", "2025-01-05 09:30:00", "2025-01-07 11:00:00"),
    ("ord_003", "cus_001", "pro_002", "cancelled", 4500, 200, "referral", "2025-01-07 16:00:00", "2025-01-08 09:00:00"),
    ("ord_004", "cus_003", "pro_004", "shipped", 2999, 0, "direct", "2025-01-10 08:00:00", "2025-01-11 10:00:00"),
    ("ord_005", "cus_004", "pro_001", "delivered", 8999, 999, "organic", "2025-01-12 14:00:00", "2025-01-14 16:00:00"),
    ("ord_006", "cus_002", "pro_005", "pending", 1999, 0, "paid", "2025-01-14 11:00:00", None),
    ("ord_007", "cus_005", "pro_003", "confirmed", 12999, 1000, "referral", "2025-01-15 13:00:00", "2025-01-15 14:00:00"),
    ("ord_008", "cus_003", "pro_002", "delivered", 4500, 0, "direct", "2025-01-17 10:00:00", "2025-01-19 12:00:00"),
    ("ord_009", "cus_001", "pro_004", "cancelled", 2999, 0, "organic", "2025-01-19 15:00:00", "2025-01-20 08:00:00"),
    ("ord_010", "cus_006", "pro_001", "delivered", 8999, 500, "paid", "2025-01-20 09:00:00", "2025-01-22 11:00:00"),
    ("ord_011", "cus_004", "pro_005", "delivered", 1999, 0, "direct", "2025-01-21 12:00:00", "2025-01-23 10:00:00"),
    ("ord_012", "cus_005", "pro_002", "shipped", 4500, 300, "referral", "2025-01-22 08:00:00", "2025-01-23 09:00:00"),
]

CUSTOMERS = [
    ("cus_001", "alice@example.com", "US", "pro", "2024-06-01 00:00:00"),
    ("cus_002", "bob@example.com", "GB", "starter", "2024-07-15 00:00:00"),
    ("cus_003", "carlos@example.com", "MX", "free", "2024-08-01 00:00:00"),
    ("cus_004", "diana@example.com", "US", "enterprise", "2024-09-10 00:00:00"),
    ("cus_005", "eric@example.com", "FR", "pro", "2024-10-05 00:00:00"),
    ("cus_006", "fiona@example.com", "DE", "starter", "2024-11-20 00:00:00"),
]

PRODUCTS = [
    ("pro_001", "AirPods Pro", "electronics", 8999, "true"),
    ("pro_002", "Cotton Tee", "clothing", 4500, "true"),
    ("pro_003", "MacBook Air", "electronics", 129999, "true"),
    ("pro_004", "Granola Bar", "food", 299, "true"),
    ("pro_005", "DataViz SaaS", "software", 1999, "true"),
]

# The instant the sample's lifetime values are evaluated at.
SAMPLE_AS_OF = datetime(2025, 4, 19, 18, 0, 0, tzinfo=timezone.utc)


def orders_df(spark: SparkSession, rows=ORDERS):
    return spark.createDataFrame([(*r[:7], ts(r[7]), ts(r[8])) for r in rows], RAW_ORDERS)


def customers_df(spark: SparkSession, rows=CUSTOMERS):
    return spark.createDataFrame([(*r[:4], ts(r[4])) for r in rows], RAW_CUSTOMERS)


def products_df(spark: SparkSession, rows=PRODUCTS):
    return spark.createDataFrame(rows, RAW_PRODUCTS)


def changes_df(spark: SparkSession, rows):
    """rows: (change_id, batch_id, extracted_at, *order columns as in ORDERS)."""
    return spark.createDataFrame([(r[0], r[1], ts(r[2]), *r[3:10], ts(r[10]), ts(r[11])) for r in rows], RAW_ORDER_CHANGES)


def sample_sources(spark: SparkSession, orders=ORDERS, customers=CUSTOMERS, products=PRODUCTS, changes=None, prefix="sample") -> SourceConfig:
    """Register the rows as temp views and point the logical sources at them."""
    orders_df(spark, orders).createOrReplaceTempView(f"{prefix}_orders")
    customers_df(spark, customers).createOrReplaceTempView(f"{prefix}_customers")
    products_df(spark, products).createOrReplaceTempView(f"{prefix}_products")
    cfg = {
        "raw.orders": Source("", RAW_ORDERS, table=f"{prefix}_orders"),
        "raw.customers": Source("", RAW_CUSTOMERS, table=f"{prefix}_customers"),
        "raw.products": Source("", RAW_PRODUCTS, table=f"{prefix}_products"),
    }
    if changes is not None:
        changes_df(spark, changes).createOrReplaceTempView(f"{prefix}_changes")
        cfg["raw.order_changes"] = Source("", RAW_ORDER_CHANGES, table=f"{prefix}_changes")
    return SourceConfig(cfg)


def sample_folder(spark: SparkSession, directory, changes) -> str:
    """The rows as Parquet extracts in a folder, for jobs and reference SQL that read one."""
    tables = {"shop_orders": orders_df(spark), "shop_customers": customers_df(spark), "shop_products": products_df(spark), "order_changes": changes_df(spark, changes)}
    for name, rows in tables.items():
        rows.toPandas().to_parquet(f"{directory}/{name}.parquet", coerce_timestamps="us")
    return str(directory)
