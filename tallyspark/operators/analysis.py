"""Analyses over the models: reconciliations, rankings, cohorts and shares."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import safe_ratio
from tallyspark.functions.time import days_between, month_start, timestamp_literal, utc_date, utc_datetime
from tallyspark.operators.joins import key_salts, salted_join
from tallyspark.operators.marts import (
    ACTIVE_WINDOW,
    MART_CUSTOMER_LIFETIME_VALUE_BODY,
    MART_DAILY_REVENUE_BODY,
    MARTS_CTES,
    daily_revenue,
    not_cancelled,
)
from tallyspark.operators.staging import STAGING_CTES, utc_date_sql, with_ctes
from tallyspark.operators.star import AGG_DAILY_REVENUE_BODY, RPT_CUSTOMER_LIFETIME_VALUE_BODY, STAR_CTES
from tallyspark.operators.metrics import join_related


def top_rows(df: DataFrame, order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``, one task merges them), so only ``n`` rows per task move; the
    position is numbered on those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)


def top_n_per_group(df: DataFrame, group: list[str], value: str, n: int, salt_buckets: int = 64) -> DataFrame:
    """Rows whose ``value`` ranks within the top ``n`` of their group (rank = 1 + number strictly greater).

    Ties are kept. A row of rank <= n in its group also has rank <= n within
    any subset of the group, so the rows are first ranked within
    ``salt_buckets`` hash slices of each group (many bounded tasks, even for
    a huge group) and only those candidates are ranked again per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("__salt", salt)
    w1 = Window.partitionBy(*group, "__salt").orderBy(F.col(value).desc())
    cand = salted.withColumn("__r", F.rank().over(w1)).where(F.col("__r") <= n).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return cand.withColumn("rank", F.rank().over(w2).cast("bigint")).where(F.col("rank") <= n)


def reconcile(a: DataFrame, b: DataFrame, keys: list[str], pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Full outer match of two tables on NULL-safe keys, keeping groups where any pair differs.

    ``pairs`` holds ``(column, name in output for a, name for b)``. NULL
    equals NULL; a group missing on one side gets NULLs for it.
    """
    la = a.select(*[F.col(k).alias(f"__a_{k}") for k in keys], *[F.col(c).alias(na) for c, na, _ in pairs])
    lb = b.select(*[F.col(k).alias(f"__b_{k}") for k in keys], *[F.col(c).alias(nb) for c, _, nb in pairs])
    la = la.withColumn("__in_a", F.lit(True))
    lb = lb.withColumn("__in_b", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"__a_{k}").eqNullSafe(F.col(f"__b_{k}"))
        cond = c if cond is None else cond & c
    j = la.join(lb, cond, "full_outer")
    same = None
    for _, na, nb in pairs:
        c = F.col(na).eqNullSafe(F.col(nb))
        same = c if same is None else same & c
    out_keys = [
        F.when(F.col("__in_a"), F.col(f"__a_{k}")).otherwise(F.col(f"__b_{k}")).alias(k) for k in keys
    ]
    return j.where(~same).select(*out_keys, *[F.col(n) for _, na, nb in pairs for n in (na, nb)])


def lineage_revenue_reconciliation(mart_daily: DataFrame, agg_daily: DataFrame) -> DataFrame:
    """Days, channels and countries where the two lineages' revenue or order count differ."""
    keys = ["date_day", "channel", "country"]
    r = reconcile(
        mart_daily,
        agg_daily,
        keys,
        [("total_revenue_usd", "revenue_a", "revenue_b"), ("order_count", "count_a", "count_b")],
    )
    return r.select(*keys, "revenue_a", "revenue_b", "count_a", "count_b")


def clv_lineage_reconciliation(mart_clv: DataFrame, rpt_clv: DataFrame) -> DataFrame:
    """Customers whose sets of (orders, spend) pairs differ between the lineages."""
    a = mart_clv.select("customer_id", "total_orders", "total_spend_usd").distinct().withColumn("side", F.lit("a"))
    b = rpt_clv.select("customer_id", "total_orders", "total_spend_usd").distinct().withColumn("side", F.lit("b"))
    both = a.unionByName(b)
    pair = F.struct("total_orders", "total_spend_usd")
    # a pair present on only one side marks the customer as differing
    per_pair = both.groupBy("customer_id", "total_orders", "total_spend_usd").agg(
        F.count_distinct("side").alias("n_sides")
    )
    per_customer = per_pair.groupBy("customer_id").agg(
        F.max(F.col("n_sides") < 2).alias("differs"), F.count(F.lit(1)).alias("n_versions")
    )
    smallest = both.groupBy("customer_id").agg(
        F.min(F.when(F.col("side") == "a", pair)).alias("pa"), F.min(F.when(F.col("side") == "b", pair)).alias("pb")
    )
    return per_customer.where("differs").join(smallest, "customer_id").select(
        "customer_id",
        F.col("pa.total_orders").cast("bigint").alias("orders_a"),
        F.col("pa.total_spend_usd").cast("decimal(28,2)").alias("spend_a"),
        F.col("pb.total_orders").cast("bigint").alias("orders_b"),
        F.col("pb.total_spend_usd").cast("decimal(28,2)").alias("spend_b"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )


def active_flag_disagreement(customers_prep: DataFrame, as_of: datetime) -> DataFrame:
    """Customers whose activity differs between the timestamp rule and the calendar-day rule."""
    as_of_day = utc_date(timestamp_literal(utc_datetime(as_of)))
    by_day = F.coalesce(days_between(as_of_day, utc_date(F.col("last_order_at"))) <= ACTIVE_WINDOW.days, F.lit(False))
    c = customers_prep.select(
        "customer_nk_id", "last_order_at", F.col("is_active_customer").alias("by_time"), by_day.alias("by_day")
    )
    return c.where(F.col("by_time") != F.col("by_day")).distinct()


def revenue_by_category_daily(orders_enriched: DataFrame) -> DataFrame:
    """Daily revenue and confirmed-order counts per product category (marts rules)."""
    return daily_revenue(orders_enriched, ["product_category"])


def revenue_by_category_and_plan(
    fct: DataFrame, dim_customers: DataFrame, dim_products: DataFrame, salts: dict[str, dict] | None = None
) -> DataFrame:
    """Fact measures sliced by product category and customer plan along the many-to-one links.

    ``salts`` holds the salts of large surrogate keys by fact column, if known.
    """
    rel = {
        "product": (dim_products, "product_sk_id", "product_sk_id"),
        "customer": (dim_customers, "customer_sk_id", "customer_sk_id"),
    }
    j = join_related(fct.select("product_sk_id", "customer_sk_id", "amount_usd"), rel, ["product.category", "customer.plan"], salts)
    g = j.groupBy(F.col("product_category").alias("category"), F.col("customer_plan").alias("plan")).agg(
        F.sum("amount_usd").alias("total_amount_usd"), F.count(F.lit(1)).alias("order_count")
    )
    return g.select(
        "category",
        "plan",
        F.col("total_amount_usd").cast("decimal(38,2)").alias("total_amount_usd"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


def monthly_revenue_by_signup_cohort(fct: DataFrame, dim_customers: DataFrame, customer_salts: dict | None = None) -> DataFrame:
    """Revenue, order rows and buying customers per signup month and order month (star).

    ``customer_salts`` holds the salts of large surrogate keys; without it they are counted.
    """
    f = fct.where(not_cancelled(F.col("status"))).select("customer_sk_id", "order_date", "amount_usd")
    c = dim_customers.select("customer_sk_id", F.col("created_at").alias("signed_up_at"))
    salts = key_salts(f, "customer_sk_id") if customer_salts is None else customer_salts
    j = salted_join(f, c, "customer_sk_id", "customer_sk_id", salts)
    g = j.groupBy(
        month_start(utc_date(F.col("signed_up_at"))).alias("signup_month"), month_start("order_date").alias("order_month")
    ).agg(
        F.sum("amount_usd").alias("revenue_usd"),
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("customer_sk_id").alias("customers"),
    )
    return g.select(
        "signup_month",
        "order_month",
        F.col("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
        F.col("order_rows").cast("bigint").alias("order_rows"),
        F.col("customers").cast("bigint").alias("customers"),
    )


def top_products_by_revenue_per_category(orders_enriched: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by revenue within each category, ties kept (NULL sums left out)."""
    per = (
        orders_enriched.groupBy("product_category", "product_sk_id")
        .agg(F.sum("revenue_usd").alias("revenue_usd"))
        .where(F.col("revenue_usd").isNotNull())
    )
    top = top_n_per_group(per, ["product_category"], "revenue_usd", n)
    return top.select(
        "product_category",
        "product_sk_id",
        F.col("revenue_usd").cast("decimal(28,2)").alias("revenue_usd"),
        "rank",
    )


def discount_share_by_channel_month(stg_orders: DataFrame) -> DataFrame:
    """Gross value, discounts and their share per order month and channel (non-cancelled orders)."""
    o = stg_orders.where(not_cancelled(F.col("order_status")) & F.col("amount_cents").isNotNull())
    g = o.groupBy(month_start(utc_date("created_at")).alias("order_month"), "acquisition_channel").agg(
        F.sum("amount_cents").alias("gross_cents"), F.sum("discount_cents").alias("discount_cents")
    )
    return g.select(
        "order_month",
        "acquisition_channel",
        F.col("gross_cents").cast("decimal(28,0)").alias("gross_cents"),
        F.col("discount_cents").cast("decimal(28,0)").alias("discount_cents"),
        safe_ratio(F.col("discount_cents"), F.col("gross_cents")).alias("discount_share"),
    )


def fact_vs_state(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Orders whose fact statuses differ from their current status (NULL equal to NULL).

    One row per order id in either table where the fact has no row, the
    state has no row, or some fact status differs. ``fact_status`` is the
    smallest fact status (NULL lowest). The state holds an order once. Both sides
    are grouped by order, so each is shuffled once and the join adds nothing.
    """
    i = fact.where(F.col("order_nk").isNotNull()).groupBy(F.col("order_nk").alias("order_id")).agg(
        F.min("status").alias("smallest"),
        F.max("status").alias("greatest"),
        F.max(F.col("status").isNull()).alias("has_null"),
        F.lit(True).alias("in_i"),
    )
    s = state.where(F.col("order_nk_id").isNotNull()).select(
        F.col("order_nk_id").alias("order_id"), F.col("order_status").alias("current_status"), F.lit(True).alias("in_s")
    )
    status = F.col("current_status")
    same = F.col("smallest").eqNullSafe(status) & F.col("greatest").eqNullSafe(status) & (F.col("has_null") == status.isNull())
    return i.join(s, "order_id", "full_outer").where(F.col("in_i").isNull() | F.col("in_s").isNull() | ~same).select(
        "order_id",
        F.when(~F.col("has_null"), F.col("smallest")).alias("fact_status"),
        "current_status",
        F.col("in_i").isNotNull().alias("in_fact"),
        F.col("in_s").isNotNull().alias("in_current"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

_BOTH = {
    **MARTS_CTES,
    **STAR_CTES,
    "mart_daily_revenue": MART_DAILY_REVENUE_BODY,
    "agg_daily_revenue": AGG_DAILY_REVENUE_BODY,
    "mart_customer_lifetime_value": MART_CUSTOMER_LIFETIME_VALUE_BODY,
    "rpt_customer_lifetime_value": RPT_CUSTOMER_LIFETIME_VALUE_BODY,
}

REVENUE_BY_CATEGORY_AND_PLAN_SQL = with_ctes(
    STAR_CTES,
    """
SELECT p.category, c.plan, CAST(sum(f.amount_usd) AS DECIMAL(38,2)) AS total_amount_usd,
       CAST(count(*) AS BIGINT) AS order_count
FROM fct_orders f
LEFT JOIN dim_products p ON f.product_sk_id = p.product_sk_id
LEFT JOIN dim_customers c ON f.customer_sk_id = c.customer_sk_id
GROUP BY 1, 2
""",
)

TOP_CUSTOMERS_BY_SPEND_SQL = with_ctes(
    _BOTH,
    """
SELECT CAST(row_number() OVER (ORDER BY total_spend_usd DESC NULLS LAST, customer_id ASC NULLS LAST,
                                     country ASC NULLS LAST, plan ASC NULLS LAST) AS INTEGER) AS rank, *
FROM mart_customer_lifetime_value
ORDER BY total_spend_usd DESC NULLS LAST, customer_id ASC NULLS LAST, country ASC NULLS LAST, plan ASC NULLS LAST
LIMIT 100
""",
)

LINEAGE_REVENUE_RECONCILIATION_SQL = with_ctes(
    _BOTH,
    """
SELECT coalesce(a.date_day, b.date_day) AS date_day,
       CASE WHEN a.date_day IS NOT NULL THEN a.channel ELSE b.channel END AS channel,
       CASE WHEN a.date_day IS NOT NULL THEN a.country ELSE b.country END AS country,
       a.total_revenue_usd AS revenue_a, b.total_revenue_usd AS revenue_b,
       a.order_count AS count_a, b.order_count AS count_b
FROM mart_daily_revenue a
FULL OUTER JOIN agg_daily_revenue b
  ON a.date_day IS NOT DISTINCT FROM b.date_day AND a.channel IS NOT DISTINCT FROM b.channel
 AND a.country IS NOT DISTINCT FROM b.country
WHERE a.total_revenue_usd IS DISTINCT FROM b.total_revenue_usd OR a.order_count IS DISTINCT FROM b.order_count
""",
)

ACTIVE_FLAG_DISAGREEMENT_SQL = with_ctes(
    MARTS_CTES,
    f"""
SELECT DISTINCT customer_nk_id, last_order_at, is_active_customer AS by_time,
       coalesce(DATE '2025-07-01' - {utc_date_sql('last_order_at')} <= 90, false) AS by_day
FROM int_customers_prep
WHERE is_active_customer <> coalesce(DATE '2025-07-01' - {utc_date_sql('last_order_at')} <= 90, false)
""",
)

REVENUE_BY_CATEGORY_DAILY_SQL = with_ctes(
    MARTS_CTES,
    f"""
SELECT {utc_date_sql('created_at')} AS date_day, product_category,
       CAST(count(DISTINCT CASE WHEN order_status IN ('confirmed', 'delivered') THEN order_nk_id END) AS BIGINT) AS order_count,
       CAST(sum(revenue_usd) AS DECIMAL(28,2)) AS total_revenue_usd,
       CAST(sum(revenue_usd) AS DOUBLE)
         / nullif(count(DISTINCT CASE WHEN order_status IN ('confirmed', 'delivered') THEN order_nk_id END), 0)
         AS avg_order_value_usd
FROM int_orders_enriched WHERE order_status <> 'cancelled'
GROUP BY 1, 2
""",
)

MONTHLY_REVENUE_BY_SIGNUP_COHORT_SQL = with_ctes(
    STAR_CTES,
    f"""
SELECT CAST(date_trunc('month', {utc_date_sql('c.created_at')}) AS DATE) AS signup_month,
       CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       CAST(sum(f.amount_usd) AS DECIMAL(38,2)) AS revenue_usd, CAST(count(*) AS BIGINT) AS order_rows,
       CAST(count(DISTINCT f.customer_sk_id) AS BIGINT) AS customers
FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_sk_id = c.customer_sk_id
WHERE f.status <> 'cancelled'
GROUP BY 1, 2
""",
)

TOP_PRODUCTS_BY_REVENUE_PER_CATEGORY_SQL = with_ctes(
    MARTS_CTES,
    """
SELECT product_category, product_sk_id, revenue_usd, rank FROM (
  SELECT product_category, product_sk_id, CAST(sum(revenue_usd) AS DECIMAL(28,2)) AS revenue_usd,
         CAST(rank() OVER (PARTITION BY product_category ORDER BY sum(revenue_usd) DESC) AS BIGINT) AS rank
  FROM int_orders_enriched GROUP BY 1, 2 HAVING sum(revenue_usd) IS NOT NULL
) WHERE rank <= 10
""",
)

DISCOUNT_SHARE_BY_CHANNEL_MONTH_SQL = with_ctes(
    STAGING_CTES,
    f"""
SELECT CAST(date_trunc('month', {utc_date_sql('created_at')}) AS DATE) AS order_month, acquisition_channel,
       CAST(sum(amount_cents) AS DECIMAL(28,0)) AS gross_cents, CAST(sum(discount_cents) AS DECIMAL(28,0)) AS discount_cents,
       CAST(sum(discount_cents) AS DOUBLE) / nullif(CAST(sum(amount_cents) AS DOUBLE), 0) AS discount_share
FROM stg_orders WHERE order_status <> 'cancelled' AND amount_cents IS NOT NULL
GROUP BY 1, 2
""",
)

CLV_LINEAGE_RECONCILIATION_SQL = with_ctes(
    {
        **_BOTH,
        "a": "SELECT DISTINCT customer_id, total_orders, total_spend_usd FROM mart_customer_lifetime_value",
        "b": "SELECT DISTINCT customer_id, total_orders, total_spend_usd FROM rpt_customer_lifetime_value",
        "pairs": "SELECT *, 'a' AS side FROM a UNION ALL SELECT *, 'b' AS side FROM b",
        "per_pair": "SELECT customer_id, total_orders, total_spend_usd, count(DISTINCT side) AS n_sides "
        "FROM pairs GROUP BY 1, 2, 3",
    },
    """
SELECT p.customer_id,
       (SELECT x.total_orders FROM a x WHERE x.customer_id = p.customer_id
        ORDER BY x.total_orders NULLS FIRST, x.total_spend_usd NULLS FIRST LIMIT 1) AS orders_a,
       (SELECT x.total_spend_usd FROM a x WHERE x.customer_id = p.customer_id
        ORDER BY x.total_orders NULLS FIRST, x.total_spend_usd NULLS FIRST LIMIT 1) AS spend_a,
       (SELECT x.total_orders FROM b x WHERE x.customer_id = p.customer_id
        ORDER BY x.total_orders NULLS FIRST, x.total_spend_usd NULLS FIRST LIMIT 1) AS orders_b,
       (SELECT x.total_spend_usd FROM b x WHERE x.customer_id = p.customer_id
        ORDER BY x.total_orders NULLS FIRST, x.total_spend_usd NULLS FIRST LIMIT 1) AS spend_b,
       CAST(count(*) AS BIGINT) AS n_versions
FROM per_pair p GROUP BY p.customer_id HAVING min(n_sides) < 2
""",
)
