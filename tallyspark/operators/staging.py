"""Staging: one cleaned, typed row per raw row that has a primary key.

Staging renames, lower- or upper-cases enumerations and fixes types. It does
not trim, deduplicate or validate: repeated rows stay repeated and odd values
stay visible, so the data checks can report them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import CENTS
from tallyspark.functions.text import parse_flag


def stg_orders(raw_orders: DataFrame, keep=()) -> DataFrame:
    """Staged orders: non-NULL order ids, lower-cased status and channel, discount defaulted to 0.

    ``keep`` names raw columns carried unchanged in front (such as the change
    and batch ids of change extracts).
    """
    o = raw_orders
    return o.where(o.order_id.isNotNull()).select(
        *[o[c] for c in keep],
        o.order_id.alias("order_nk_id"),
        o.customer_id.alias("customer_nk_id"),
        o.product_id.alias("product_nk_id"),
        F.lower(o.status).alias("order_status"),
        o.amount_cents.cast(CENTS).alias("amount_cents"),
        F.coalesce(o.discount_cents.cast(CENTS), F.lit(0).cast(CENTS)).alias("discount_cents"),
        F.lower(o.channel).alias("acquisition_channel"),
        o.created_at.cast("timestamp").alias("created_at"),
        o.updated_at.cast("timestamp").alias("updated_at"),
    )


STG_ORDER_COLUMNS = [
    "order_nk_id",
    "customer_nk_id",
    "product_nk_id",
    "order_status",
    "amount_cents",
    "discount_cents",
    "acquisition_channel",
    "created_at",
    "updated_at",
]


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Staged customers: non-NULL ids, lower-cased email and plan, upper-cased country."""
    c = raw_customers
    return c.where(c.customer_id.isNotNull()).select(
        c.customer_id.alias("customer_nk_id"),
        F.lower(c.email).alias("email_address"),
        F.upper(c.country).alias("country_code"),
        F.lower(c.plan).alias("subscription_plan"),
        c.created_at.cast("timestamp").alias("created_at"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Staged products: non-NULL ids, lower-cased category, parsed active flag; inactive products stay."""
    p = raw_products
    return p.where(p.product_id.isNotNull()).select(
        p.product_id.alias("product_nk_id"),
        p["name"].alias("product_name"),
        F.lower(p.category).alias("product_category"),
        p.unit_price_cents.cast(CENTS).alias("unit_price_cents"),
        parse_flag(p.is_active, "is_active").alias("is_active"),
    )


# ---------------------------------------------------------------------------
# Staging by naming convention
# ---------------------------------------------------------------------------

# Tokens that mark a money or quantity column, whose values become decimals
# (a ``cents`` token marks money too, so every ``*_cents`` column is numeric).
NUMERIC_TOKENS = ("amount", "price", "revenue", "count", "qty", "cents")
NUMERIC_TYPE = "decimal(38,9)"


def snake_case(name: str) -> str:
    """``OrderID`` -> ``order_id``, ``created-At`` -> ``created_at``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def type_by_convention(name: str) -> str:
    """Spark type for a snake-case column name; the first matching rule wins.

    Whole underscore-separated tokens are matched: a last token ``id`` is a
    string key, a last token ``at`` or ``date`` a timestamp, any token among
    the numeric tokens a decimal; everything else is a string.
    """
    tokens = name.split("_")
    last = tokens[-1]
    if last == "id":
        return "string"
    if last in ("at", "date"):
        return "timestamp"
    if any(t in NUMERIC_TOKENS for t in tokens):
        return NUMERIC_TYPE
    return "string"


def conform(df: DataFrame, primary_key: str, types: dict[str, str] | None = None) -> DataFrame:
    """Stage any table by convention: snake-case names, keyless rows dropped, typed by name.

    ``types`` overrides the inferred type of individual (snake-case) columns.
    All renames and casts are one projection; the key filter is on the source
    column, so it reaches the scan.
    """
    types = types or {}
    renamed = {c: snake_case(c) for c in df.columns}
    if len(set(renamed.values())) != len(renamed):
        raise ValueError(f"snake-case names collide: {renamed}")
    source_key = next((c for c, n in renamed.items() if n == snake_case(primary_key)), None)
    if source_key is None:
        raise ValueError(f"primary key {primary_key!r} not among columns {df.columns}")
    cols = []
    for c, n in renamed.items():
        target = types.get(n, type_by_convention(n))
        cols.append(df[c].cast(target).alias(n))
    return df.where(df[source_key].isNotNull()).select(*cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

# UTC calendar date of a timestamp column, independent of the SQL session zone.
def utc_date_sql(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000.0) AS INTEGER))"


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes.items()) + "\n" + body


STG_ORDERS_SQL = """
SELECT order_id AS order_nk_id, customer_id AS customer_nk_id, product_id AS product_nk_id,
       lower(status) AS order_status, CAST(amount_cents AS DECIMAL(18,0)) AS amount_cents,
       CAST(coalesce(discount_cents, 0) AS DECIMAL(18,0)) AS discount_cents,
       lower(channel) AS acquisition_channel, created_at, updated_at
FROM shop_orders WHERE order_id IS NOT NULL
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id AS customer_nk_id, lower(email) AS email_address, upper(country) AS country_code,
       lower(plan) AS subscription_plan, created_at
FROM shop_customers WHERE customer_id IS NOT NULL
"""

STG_PRODUCTS_SQL = """
SELECT product_id AS product_nk_id, name AS product_name, lower(category) AS product_category,
       CAST(unit_price_cents AS DECIMAL(18,0)) AS unit_price_cents,
       CASE WHEN is_active IS NULL THEN NULL
            WHEN lower(trim(is_active)) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(is_active)) IN ('false', 'f', 'no', 'n', '0') THEN false
            ELSE error('unparseable is_active') END AS is_active
FROM shop_products WHERE product_id IS NOT NULL
"""

STAGING_CTES = {
    "stg_orders": STG_ORDERS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
}

SOURCE_SCAN_ORDERS_SQL = (
    "SELECT order_id, customer_id, product_id, status, amount_cents, discount_cents, channel, created_at, updated_at "
    "FROM shop_orders"
)

CONFORM_ORDER_CHANGES_SQL = """
SELECT CAST(change_id AS VARCHAR) AS change_id, CAST(batch_id AS VARCHAR) AS batch_id, extracted_at, order_id,
       customer_id, product_id, status, CAST(amount_cents AS DECIMAL(38,9)) AS amount_cents,
       CAST(discount_cents AS DECIMAL(38,9)) AS discount_cents, channel, created_at, updated_at
FROM order_changes WHERE change_id IS NOT NULL
"""
