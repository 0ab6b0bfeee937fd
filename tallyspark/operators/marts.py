"""The marts lineage: prepared orders, customers and products, the enriched
order table, daily revenue and customer lifetime value.

Conventions of this lineage:

* a cancelled order earns 0 revenue; a NULL status is not cancelled;
* order counts are distinct order ids; daily counts only confirmed or
  delivered orders;
* foreign surrogate keys are hashed from the order's own ids, so orphans keep
  a key and simply find no dimension row;
* a customer is active when the last order is at most 90 days of 24 hours
  before ``as_of``.

Joins to the customer and product tables are plain left equi-joins: a repeated
id in those tables multiplies order rows, exactly as the SQL semantics say.
Spark chooses broadcast or sort-merge per join from the statistics, and
adaptive execution splits skewed join partitions (one reseller places about a
tenth of all orders).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import key_text, surrogate_key
from tallyspark.operators.joins import salted_join, with_missing_key
from tallyspark.functions.money import USD, cents_to_usd, safe_ratio
from tallyspark.functions.time import days_between, timestamp_literal, utc_date, utc_datetime
from tallyspark.operators.staging import STAGING_CTES, utc_date_sql, with_ctes

CANCELLED = "cancelled"
COUNTED_STATUSES = ("confirmed", "delivered")
ACTIVE_WINDOW = timedelta(days=90)


def not_cancelled(status):
    """Status present and not cancelled (plain comparison: NULL is not kept)."""
    return status.isNotNull() & (status != CANCELLED)


def int_orders_prep(stg_orders: DataFrame) -> DataFrame:
    """Orders with three surrogate keys and ``revenue_usd`` (0 when cancelled, else net dollars)."""
    o = stg_orders
    revenue = F.when(o.order_status == CANCELLED, F.lit(0).cast(USD)).otherwise(
        cents_to_usd(o.amount_cents - o.discount_cents)
    )
    return o.select(
        surrogate_key(o.order_nk_id).alias("order_sk_id"),
        surrogate_key(o.customer_nk_id).alias("customer_sk_id"),
        surrogate_key(o.product_nk_id).alias("product_sk_id"),
        "order_nk_id",
        "customer_nk_id",
        "product_nk_id",
        "order_status",
        "acquisition_channel",
        "amount_cents",
        "discount_cents",
        revenue.cast(USD).alias("revenue_usd"),
        "created_at",
        "updated_at",
    )


def int_products_prep(stg_products: DataFrame) -> DataFrame:
    """Products with a surrogate key; the price stays in cents."""
    p = stg_products
    return p.select(
        surrogate_key(p.product_nk_id).alias("product_sk_id"),
        "product_nk_id",
        "product_name",
        "product_category",
        "unit_price_cents",
        "is_active",
    )


def customer_last_order(stg_orders: DataFrame) -> DataFrame:
    """Latest ``created_at`` per customer id, any status (NULL id is one group)."""
    return stg_orders.groupBy("customer_nk_id").agg(F.max("created_at").alias("last_order_at"))


def int_customers_prep(stg_customers: DataFrame, stg_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Customers with a key, their last order time and a 90-day activity flag by timestamp.

    The last-order aggregate is computed before the join (one row per id), so
    the join never multiplies customers.
    """
    cutoff = timestamp_literal(utc_datetime(as_of) - ACTIVE_WINDOW)
    last = customer_last_order(stg_orders).where(F.col("customer_nk_id").isNotNull())
    c = stg_customers.join(last, "customer_nk_id", "left")
    return c.select(
        surrogate_key(F.col("customer_nk_id")).alias("customer_sk_id"),
        "customer_nk_id",
        "email_address",
        "country_code",
        "subscription_plan",
        "created_at",
        "last_order_at",
        F.coalesce(F.col("last_order_at") >= cutoff, F.lit(False)).alias("is_active_customer"),
    )


#: Columns that tell orders apart and that every mart reads anyway.
ROW = ("order_nk_id", "created_at")


def customer_attributes(customers: DataFrame) -> DataFrame:
    """What orders look up of their customer."""
    return customers.select(key_text("customer_nk_id").alias("customer_key"), "country_code", "subscription_plan")


def product_attributes(products: DataFrame) -> DataFrame:
    """What orders look up of their product."""
    return products.select(key_text("product_nk_id").alias("product_key"), "product_category")


def orders_with_attributes(
    orders_prep: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_salts: dict | None = None,
    product_salts: dict | None = None,
) -> DataFrame:
    """Each prepared order with the attributes of its customer and its product.

    These come from :func:`customer_attributes` and :func:`product_attributes`.
    Where no attribute of a table is read, its repeated keys
    (:func:`tallyspark.operators.joins.repeated_keys`) give the same rows, and the
    orders are not shuffled for it. Surrogate keys are equal where the texts they
    hash are, so the joins compare those texts, which the rows keep as
    ``customer_key`` and ``product_key``. The salts, by natural key, spread the
    orders of large keys over join partitions
    (:func:`tallyspark.operators.joins.salted_join`). ``order_day`` is the UTC day,
    which the joins shuffle in place of the time where only the day is read.
    """
    o = orders_prep.select(
        key_text("customer_nk_id").alias("customer_key"),
        key_text("product_nk_id").alias("product_key"),
        "order_nk_id",
        "order_status",
        "acquisition_channel",
        "revenue_usd",
        "created_at",
        utc_date("created_at").alias("order_day"),
    )
    # products first: where only their repeated keys are joined, the customers' join no longer shuffles the product
    j = salted_join(o, products, "product_key", "product_key", with_missing_key(o, product_salts), spread_by=ROW)
    return salted_join(j, customers, "customer_key", "customer_key", with_missing_key(o, customer_salts), spread_by=ROW)


def int_orders_enriched(
    orders_prep: DataFrame,
    customers_prep: DataFrame,
    products_prep: DataFrame,
    customer_salts: dict | None = None,
    product_salts: dict | None = None,
) -> DataFrame:
    """Each prepared order with customer country and plan and product category.

    Only the three attribute columns and the join keys are read from the two
    dimension-like tables, so the scans are pruned to them. The surrogate keys are
    hashed after the joins: the three digests, which do not compress, would make up
    most of what these shuffle.
    """
    j = orders_with_attributes(
        orders_prep, customer_attributes(customers_prep), product_attributes(products_prep), customer_salts, product_salts
    )
    return j.select(
        surrogate_key(F.col("order_nk_id")).alias("order_sk_id"),
        surrogate_key(F.col("customer_key")).alias("customer_sk_id"),
        surrogate_key(F.col("product_key")).alias("product_sk_id"),
        "order_nk_id",
        "order_status",
        "acquisition_channel",
        "revenue_usd",
        "created_at",
        "country_code",
        "subscription_plan",
        "product_category",
    )


def daily_revenue(orders_enriched: DataFrame, by: list[str], day: Column | None = None) -> DataFrame:
    """Daily revenue by UTC day (``day``, by default that of ``created_at``) and the given enriched columns.

    Over non-cancelled rows: summed revenue, the number of distinct confirmed
    or delivered order ids, and their ratio (NULL at count 0). Rows multiplied
    by repeated ids add revenue again but are counted once.
    """
    e = orders_enriched.where(not_cancelled(F.col("order_status")))
    counted = F.when(F.col("order_status").isin(*COUNTED_STATUSES), F.col("order_nk_id"))
    day = utc_date("created_at") if day is None else day
    g = e.groupBy(day.alias("date_day"), *by).agg(
        F.count_distinct(counted).alias("order_count"),
        F.sum("revenue_usd").alias("total_revenue_usd"),
    )
    return g.select(
        "date_day",
        *by,
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("total_revenue_usd").cast("decimal(28,2)").alias("total_revenue_usd"),
        safe_ratio(F.col("total_revenue_usd"), F.col("order_count")).alias("avg_order_value_usd"),
    )


def mart_daily_revenue(orders: DataFrame) -> DataFrame:
    """Daily revenue per day, channel and country (the flagship mart).

    ``orders`` come from :func:`orders_with_attributes`; no product attribute is read.
    """
    e = orders.select(
        F.col("acquisition_channel").alias("channel"),
        F.col("country_code").alias("country"),
        "order_status",
        "order_nk_id",
        "revenue_usd",
        "order_day",
    )
    return daily_revenue(e, ["channel", "country"], F.col("order_day"))


def mart_customer_lifetime_value(orders: DataFrame, customers_prep: DataFrame, as_of: datetime) -> DataFrame:
    """Per customer row: distinct non-cancelled orders, spend, average and days since the last order.

    ``orders`` come from :func:`orders_with_attributes`; none of the attributes is
    read. They are aggregated per customer key first (partial aggregation absorbs
    a hot customer), then joined to the customers; a customer without orders
    gets 0, 0, NULL, NULL.
    """
    per_customer = orders.groupBy("customer_key").agg(
        F.count_distinct(F.when(not_cancelled(F.col("order_status")), F.col("order_nk_id"))).alias("n_orders"),
        F.sum("revenue_usd").alias("spend"),
        F.max("created_at").alias("last_at"),
    )
    as_of_date = utc_date(timestamp_literal(utc_datetime(as_of)))
    c = customers_prep.select(key_text("customer_nk_id").alias("customer_key"), "customer_nk_id", "country_code", "subscription_plan")
    j = c.join(per_customer, "customer_key", "left")
    return j.select(
        surrogate_key(F.col("customer_key")).alias("customer_sk_id"),
        F.col("customer_nk_id").alias("customer_id"),
        F.col("country_code").alias("country"),
        F.col("subscription_plan").alias("plan"),
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(28,2)").alias("total_spend_usd"),
        safe_ratio(F.col("spend"), F.col("n_orders")).alias("avg_order_value_usd"),
        days_between(as_of_date, utc_date(F.col("last_at"))).alias("days_since_last_order"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

_SK_NULL = "'_dbt_utils_surrogate_key_null_'"


def _sk(col: str) -> str:
    return f"md5(coalesce(CAST({col} AS VARCHAR), {_SK_NULL}))"


INT_ORDERS_PREP_BODY = f"""
SELECT {_sk('order_nk_id')} AS order_sk_id, {_sk('customer_nk_id')} AS customer_sk_id,
       {_sk('product_nk_id')} AS product_sk_id, order_nk_id, customer_nk_id, product_nk_id,
       order_status, acquisition_channel, amount_cents, discount_cents,
       CAST(CASE WHEN order_status = 'cancelled' THEN 0
                 ELSE CAST(amount_cents - discount_cents AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(18,2)) AS revenue_usd,
       created_at, updated_at
FROM stg_orders
"""

INT_PRODUCTS_PREP_BODY = f"""
SELECT {_sk('product_nk_id')} AS product_sk_id, product_nk_id, product_name, product_category,
       unit_price_cents, is_active FROM stg_products
"""

CUSTOMER_LAST_ORDER_BODY = "SELECT customer_nk_id, max(created_at) AS last_order_at FROM stg_orders GROUP BY customer_nk_id"

INT_CUSTOMERS_PREP_BODY = f"""
SELECT {_sk('c.customer_nk_id')} AS customer_sk_id, c.customer_nk_id, c.email_address, c.country_code,
       c.subscription_plan, c.created_at, l.last_order_at,
       coalesce(l.last_order_at >= TIMESTAMPTZ '2025-04-02 18:00:00+00', false) AS is_active_customer
FROM stg_customers c LEFT JOIN ({CUSTOMER_LAST_ORDER_BODY}) l ON c.customer_nk_id = l.customer_nk_id
"""

INT_ORDERS_ENRICHED_BODY = """
SELECT o.order_sk_id, o.customer_sk_id, o.product_sk_id, o.order_nk_id, o.order_status,
       o.acquisition_channel, o.revenue_usd, o.created_at, c.country_code, c.subscription_plan,
       p.product_category
FROM int_orders_prep o
LEFT JOIN int_customers_prep c ON o.customer_sk_id = c.customer_sk_id
LEFT JOIN int_products_prep p ON o.product_sk_id = p.product_sk_id
"""

MARTS_CTES = {
    **STAGING_CTES,
    "int_orders_prep": INT_ORDERS_PREP_BODY,
    "int_products_prep": INT_PRODUCTS_PREP_BODY,
    "int_customers_prep": INT_CUSTOMERS_PREP_BODY,
    "int_orders_enriched": INT_ORDERS_ENRICHED_BODY,
}

MART_DAILY_REVENUE_BODY = f"""
SELECT {utc_date_sql('created_at')} AS date_day, acquisition_channel AS channel, country_code AS country,
       CAST(count(DISTINCT CASE WHEN order_status IN ('confirmed', 'delivered') THEN order_nk_id END) AS BIGINT) AS order_count,
       CAST(sum(revenue_usd) AS DECIMAL(28,2)) AS total_revenue_usd,
       CASE WHEN count(DISTINCT CASE WHEN order_status IN ('confirmed', 'delivered') THEN order_nk_id END) > 0
            THEN CAST(sum(revenue_usd) AS DOUBLE)
                 / count(DISTINCT CASE WHEN order_status IN ('confirmed', 'delivered') THEN order_nk_id END) END
         AS avg_order_value_usd
FROM int_orders_enriched
WHERE order_status <> 'cancelled'
GROUP BY 1, 2, 3
"""

MART_CUSTOMER_LIFETIME_VALUE_BODY = f"""
SELECT c.customer_sk_id, c.customer_nk_id AS customer_id, c.country_code AS country, c.subscription_plan AS plan,
       CAST(coalesce(a.n_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(a.spend, 0) AS DECIMAL(28,2)) AS total_spend_usd,
       CASE WHEN a.n_orders > 0 THEN CAST(a.spend AS DOUBLE) / a.n_orders END AS avg_order_value_usd,
       CAST(DATE '2025-07-01' - {utc_date_sql('a.last_at')} AS BIGINT) AS days_since_last_order
FROM int_customers_prep c
LEFT JOIN (
  SELECT customer_sk_id,
         count(DISTINCT CASE WHEN order_status <> 'cancelled' THEN order_nk_id END) AS n_orders,
         sum(revenue_usd) AS spend, max(created_at) AS last_at
  FROM int_orders_enriched GROUP BY customer_sk_id
) a ON c.customer_sk_id = a.customer_sk_id
"""

INT_ORDERS_PREP_SQL = with_ctes(STAGING_CTES, INT_ORDERS_PREP_BODY)
INT_PRODUCTS_PREP_SQL = with_ctes(STAGING_CTES, INT_PRODUCTS_PREP_BODY)
CUSTOMER_LAST_ORDER_SQL = with_ctes(STAGING_CTES, CUSTOMER_LAST_ORDER_BODY)
INT_CUSTOMERS_PREP_SQL = with_ctes(STAGING_CTES, INT_CUSTOMERS_PREP_BODY)
INT_ORDERS_ENRICHED_SQL = with_ctes(MARTS_CTES, "SELECT * FROM int_orders_enriched")
MART_DAILY_REVENUE_SQL = with_ctes(MARTS_CTES, MART_DAILY_REVENUE_BODY)
MART_CUSTOMER_LIFETIME_VALUE_SQL = with_ctes(MARTS_CTES, MART_CUSTOMER_LIFETIME_VALUE_BODY)
SURROGATE_KEY_MAP_SQL = f"SELECT customer_id, {_sk('customer_id')} AS customer_sk_id FROM (SELECT DISTINCT customer_id FROM shop_orders)"

_RULES = ("total_revenue_usd >= 0", "order_count > 0", "avg_order_value_usd is not null or order_count = 0")
DAILY_REVENUE_RULE_VIOLATIONS_SQL = with_ctes(
    {**MARTS_CTES, "mart": MART_DAILY_REVENUE_BODY},
    "\nUNION ALL\n".join(f"SELECT '{r}' AS rule, * FROM mart WHERE NOT ({r})" for r in _RULES),
)
DAILY_REVENUE_MARCH_2024_SQL = with_ctes(
    {**MARTS_CTES, "mart": MART_DAILY_REVENUE_BODY},
    "SELECT * FROM mart WHERE date_day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'",
)
