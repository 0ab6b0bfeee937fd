"""The star lineage: net orders, type-1 dimensions, the order fact and the
reports built on it.

Conventions of this lineage:

* ``amount_usd`` keeps the net value of every order, cancelled included;
  cancelled rows are excluded by the reports;
* order counts are rows, so a repeated order row counts twice;
* the fact looks its foreign surrogate keys up in the dimensions by natural
  key, so an orphan gets a NULL key;
* a customer is active when the last order day is at most 90 calendar days
  before the day of ``as_of``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import surrogate_key
from tallyspark.operators.joins import odd_keys, salted_join
from tallyspark.functions.money import USD, cents_to_usd, safe_ratio
from tallyspark.functions.time import days_between, timestamp_literal, utc_date, utc_datetime
from tallyspark.operators.marts import _sk, not_cancelled
from tallyspark.operators.staging import STAGING_CTES, utc_date_sql, with_ctes

FCT_COLUMNS = [
    "order_sk_id",
    "order_nk",
    "customer_sk_id",
    "product_sk_id",
    "order_date",
    "status",
    "amount_usd",
    "channel",
    "created_at",
    "updated_at",
]


def int_orders_net(stg_orders: DataFrame, keep=()) -> DataFrame:
    """Staged orders under their raw column names with net dollars whatever the status.

    ``keep`` names extra columns carried unchanged at the end.
    """
    o = stg_orders
    return o.select(
        o.order_nk_id.alias("order_id"),
        o.customer_nk_id.alias("customer_id"),
        o.product_nk_id.alias("product_id"),
        o.order_status.alias("status"),
        "amount_cents",
        "discount_cents",
        o.acquisition_channel.alias("channel"),
        "created_at",
        "updated_at",
        cents_to_usd(o.amount_cents - o.discount_cents).alias("amount_usd"),
        *[o[c] for c in keep],
    )


def dim_customers(stg_customers: DataFrame, as_of: datetime) -> DataFrame:
    """Type-1 customer dimension: both keys, cleaned attributes and the load time."""
    c = stg_customers
    return c.select(
        surrogate_key(c.customer_nk_id).alias("customer_sk_id"),
        c.customer_nk_id.alias("customer_nk"),
        c.email_address.alias("email"),
        c.country_code.alias("country"),
        c.subscription_plan.alias("plan"),
        "created_at",
        timestamp_literal(utc_datetime(as_of)).alias("dbt_loaded_at"),
    )


def dim_products(stg_products: DataFrame, as_of: datetime) -> DataFrame:
    """Product dimension: both keys, dollar price, active flag and the load time."""
    p = stg_products
    return p.select(
        surrogate_key(p.product_nk_id).alias("product_sk_id"),
        p.product_nk_id.alias("product_nk"),
        p.product_name.alias("name"),
        p.product_category.alias("category"),
        cents_to_usd(p.unit_price_cents).alias("unit_price_usd"),
        "is_active",
        timestamp_literal(utc_datetime(as_of)).alias("dbt_loaded_at"),
    )


def _found(key: str, known: str) -> Column:
    """Whether a dimension has the key; ``known`` is NULL for keys that it holds exactly once."""
    return F.col(key).isNotNull() & F.coalesce(known, F.lit(True))


def unmatched_ids(orders_net: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer and the product ids of orders that no or several dimension rows have."""
    return (
        odd_keys(orders_net, "customer_id", dim_customers, "customer_nk", "known_customer"),
        odd_keys(orders_net, "product_id", dim_products, "product_nk", "known_product"),
    )


def fct_orders(
    orders_net: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    extra=(),
    customer_salts: dict | None = None,
    product_salts: dict | None = None,
    together: str | None = None,
    unmatched: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Order fact: dimension keys looked up by natural key, one row per joined row.

    Only the natural key column of each dimension is read. The surrogate key of a
    row found there is the hash of its natural key, so it is hashed after the
    joins, and these only have to tell which ids are unknown or repeated.
    ``unmatched`` names those, from :func:`unmatched_ids` over rows with at least
    the ids of these orders; by default the orders are read for it.
    NULL ids never match (plain equality), giving NULL keys. ``extra`` names
    columns of ``orders_net`` carried through after the fact columns. The
    salts, by natural key, spread the orders of large keys over join partitions.
    ``together`` (``day`` or ``month``) brings the rows of each such period of the
    order date together for a partitioned write, also before the keys are hashed.
    """
    c, p = unmatched or unmatched_ids(orders_net, dim_customers, dim_products)
    j = salted_join(orders_net, c, "customer_id", "customer_id", customer_salts, spread_by=("order_id", "created_at"))
    j = salted_join(j, p, "product_id", "product_id", product_salts, spread_by=("order_id", "created_at"))
    if together:
        day = utc_date("created_at")
        j = j.withColumn("period", day if together == "day" else F.trunc(day, together)).hint("rebalance", "period")
    return j.select(
        surrogate_key(F.col("order_id")).alias("order_sk_id"),
        F.col("order_id").alias("order_nk"),
        F.when(_found("customer_id", "known_customer"), surrogate_key(F.col("customer_id"))).alias("customer_sk_id"),
        F.when(_found("product_id", "known_product"), surrogate_key(F.col("product_id"))).alias("product_sk_id"),
        utc_date(F.col("created_at")).alias("order_date"),
        "status",
        F.col("amount_usd").cast(USD).alias("amount_usd"),
        "channel",
        "created_at",
        "updated_at",
        *extra,
    )


def agg_daily_revenue(fct: DataFrame, dim_customers: DataFrame, customer_salts: dict | None = None) -> DataFrame:
    """Star daily revenue per day, channel and country over non-cancelled fact rows (row counts).

    ``customer_salts``, by surrogate key, spread large customers in the join.
    """
    f = fct.select("customer_sk_id", "order_date", "status", "amount_usd", "channel").where(
        not_cancelled(F.col("status"))
    )
    c = dim_customers.select("customer_sk_id", "country")
    g = salted_join(f, c, "customer_sk_id", "customer_sk_id", customer_salts).groupBy(
        F.col("order_date").alias("date_day"), "channel", "country"
    ).agg(F.sum("amount_usd").alias("total_revenue_usd"), F.count(F.lit(1)).alias("order_count"))
    return g.select(
        "date_day",
        "channel",
        "country",
        F.col("total_revenue_usd").cast("decimal(28,2)").alias("total_revenue_usd"),
        F.col("order_count").cast("bigint").alias("order_count"),
        safe_ratio(F.col("total_revenue_usd"), F.col("order_count")).alias("avg_order_value_usd"),
    )


def rpt_customer_lifetime_value(fct: DataFrame, dim_customers: DataFrame, as_of: datetime) -> DataFrame:
    """Star lifetime report per dimension row: spend, order rows, average, recency and activity.

    The fact is aggregated per customer key before the join; customers
    without fact rows get NULL metrics and ``is_active`` false.
    """
    keep = not_cancelled(F.col("status"))
    per_customer = fct.where(F.col("customer_sk_id").isNotNull()).groupBy("customer_sk_id").agg(
        F.sum(F.when(keep, F.col("amount_usd")).otherwise(F.lit(0).cast(USD))).alias("spend"),
        F.count(F.when(keep, F.lit(1))).alias("n_orders"),
        F.max("order_date").alias("last_day"),
    )
    as_of_date = utc_date(timestamp_literal(utc_datetime(as_of)))
    c = dim_customers.select("customer_sk_id", "customer_nk", "country", "plan")
    j = c.join(per_customer, "customer_sk_id", "left")
    days = days_between(as_of_date, F.col("last_day"))
    return j.select(
        F.col("customer_nk").alias("customer_id"),
        "country",
        "plan",
        F.col("spend").cast("decimal(28,2)").alias("total_spend_usd"),
        F.col("n_orders").cast("bigint").alias("total_orders"),
        F.when(F.col("n_orders") > 0, safe_ratio(F.col("spend"), F.col("n_orders"))).alias("avg_order_value_usd"),
        days.alias("days_since_last_order"),
        F.coalesce(days <= 90, F.lit(False)).alias("is_active"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

INT_ORDERS_NET_BODY = """
SELECT order_nk_id AS order_id, customer_nk_id AS customer_id, product_nk_id AS product_id,
       order_status AS status, amount_cents, discount_cents, acquisition_channel AS channel,
       created_at, updated_at,
       CAST(CAST(amount_cents - discount_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS amount_usd
FROM stg_orders
"""

DIM_CUSTOMERS_BODY = f"""
SELECT {_sk('customer_nk_id')} AS customer_sk_id, customer_nk_id AS customer_nk, email_address AS email,
       country_code AS country, subscription_plan AS plan, created_at,
       TIMESTAMPTZ '2025-07-01 18:00:00+00' AS dbt_loaded_at
FROM stg_customers
"""

DIM_PRODUCTS_BODY = f"""
SELECT {_sk('product_nk_id')} AS product_sk_id, product_nk_id AS product_nk, product_name AS name,
       product_category AS category,
       CAST(unit_price_cents * 0.01 AS DECIMAL(18,2)) AS unit_price_usd, is_active,
       TIMESTAMPTZ '2025-07-01 18:00:00+00' AS dbt_loaded_at
FROM stg_products
"""

FCT_ORDERS_BODY = f"""
SELECT {_sk('o.order_id')} AS order_sk_id, o.order_id AS order_nk, c.customer_sk_id, p.product_sk_id,
       {utc_date_sql('o.created_at')} AS order_date, o.status, o.amount_usd, o.channel, o.created_at, o.updated_at
FROM int_orders_net o
LEFT JOIN dim_customers c ON o.customer_id = c.customer_nk
LEFT JOIN dim_products p ON o.product_id = p.product_nk
"""

STAR_CTES = {
    **STAGING_CTES,
    "int_orders_net": INT_ORDERS_NET_BODY,
    "dim_customers": DIM_CUSTOMERS_BODY,
    "dim_products": DIM_PRODUCTS_BODY,
    "fct_orders": FCT_ORDERS_BODY,
}

AGG_DAILY_REVENUE_BODY = """
SELECT f.order_date AS date_day, f.channel, c.country,
       CAST(sum(f.amount_usd) AS DECIMAL(28,2)) AS total_revenue_usd,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(f.amount_usd) AS DOUBLE) / count(*) AS avg_order_value_usd
FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_sk_id = c.customer_sk_id
WHERE f.status <> 'cancelled'
GROUP BY 1, 2, 3
"""

RPT_CUSTOMER_LIFETIME_VALUE_BODY = """
SELECT c.customer_nk AS customer_id, c.country, c.plan,
       CAST(a.spend AS DECIMAL(28,2)) AS total_spend_usd, CAST(a.n AS BIGINT) AS total_orders,
       CASE WHEN a.n > 0 THEN CAST(a.spend AS DOUBLE) / a.n END AS avg_order_value_usd,
       CAST(DATE '2025-07-01' - a.last_day AS BIGINT) AS days_since_last_order,
       coalesce(DATE '2025-07-01' - a.last_day <= 90, false) AS is_active
FROM dim_customers c
LEFT JOIN (
  SELECT customer_sk_id,
         sum(CASE WHEN status IS NOT NULL AND status <> 'cancelled' THEN amount_usd ELSE 0 END) AS spend,
         count(CASE WHEN status IS NOT NULL AND status <> 'cancelled' THEN 1 END) AS n,
         max(order_date) AS last_day
  FROM fct_orders WHERE customer_sk_id IS NOT NULL GROUP BY customer_sk_id
) a ON c.customer_sk_id = a.customer_sk_id
"""

INT_ORDERS_NET_SQL = with_ctes(STAR_CTES, "SELECT * FROM int_orders_net")
DIM_CUSTOMERS_SQL = with_ctes(STAR_CTES, "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_ctes(STAR_CTES, "SELECT * FROM dim_products")
FCT_ORDERS_SQL = with_ctes(STAR_CTES, "SELECT * FROM fct_orders")
AGG_DAILY_REVENUE_SQL = with_ctes(STAR_CTES, AGG_DAILY_REVENUE_BODY)
RPT_CUSTOMER_LIFETIME_VALUE_SQL = with_ctes(STAR_CTES, RPT_CUSTOMER_LIFETIME_VALUE_BODY)
