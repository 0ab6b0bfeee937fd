"""The seven semantic views, bound to model DataFrames.

Averages of the mart views are unweighted means of stored per-row averages
(for example of daily averages), not revenue divided by orders; that is how
the views define them, and the measure descriptions say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.analysis import _BOTH
from tallyspark.operators.metrics import Dimension, Measure, View, dims, measures, timeframes, yesno
from tallyspark.operators.staging import utc_date_sql, with_ctes

DATE_FRAMES = ("raw", "date", "week", "month", "quarter", "year")
MEAN_OF_AVERAGES = "Unweighted mean of the stored per-row averages (not revenue over orders)."


def daily_revenue_explore(mart_daily_revenue: DataFrame) -> View:
    """Explore over the marts lineage's daily revenue."""
    c = F.col
    return View(
        "mart_daily_revenue",
        mart_daily_revenue,
        dims(
            *timeframes("date_day", c("date_day"), DATE_FRAMES, is_date=True, label="Date"),
            Dimension("channel", c("channel"), "Acquisition Channel"),
            Dimension("country", c("country"), "Country"),
        ),
        measures(
            Measure("order_count", "sum", c("order_count"), "Order Count", description="Confirmed and delivered orders."),
            Measure("total_revenue_usd", "sum", c("total_revenue_usd"), "Total Revenue (USD)", "usd"),
            Measure("avg_order_value_usd", "average", c("avg_order_value_usd"), "Average Order Value (USD)", "usd",
                    MEAN_OF_AVERAGES),
        ),
    )


def customer_lifetime_value_explore(mart_customer_lifetime_value: DataFrame) -> View:
    """Explore over the marts lineage's customer lifetime value, with an activity segment."""
    c = F.col
    return View(
        "mart_customer_lifetime_value",
        mart_customer_lifetime_value,
        dims(
            Dimension("customer_sk_id", c("customer_sk_id"), hidden=True),
            Dimension("customer_id", c("customer_id"), "Customer ID"),
            Dimension("country", c("country"), "Country"),
            Dimension("plan", c("plan"), "Subscription Plan"),
            Dimension("days_since_last_order", c("days_since_last_order"), "Days Since Last Order"),
            yesno("is_active_customer", c("days_since_last_order") <= 90, "Is Active Customer"),
        ),
        measures(
            Measure("total_orders", "sum", c("total_orders"), "Total Orders"),
            Measure("total_spend_usd", "sum", c("total_spend_usd"), "Total Spend (USD)", "usd"),
            Measure("avg_order_value_usd", "average", c("avg_order_value_usd"), "Average Order Value (USD)", "usd",
                    MEAN_OF_AVERAGES),
        ),
    )


def daily_revenue_view(agg_daily_revenue: DataFrame) -> View:
    """View over the star lineage's daily revenue."""
    c = F.col
    return View(
        "daily_revenue",
        agg_daily_revenue,
        dims(
            *timeframes("date_day", c("date_day"), DATE_FRAMES, is_date=True),
            Dimension("channel", c("channel")),
            Dimension("country", c("country")),
        ),
        measures(
            Measure("total_revenue_usd", "sum", c("total_revenue_usd"), fmt="usd"),
            Measure("total_order_count", "sum", c("order_count")),
            Measure("avg_order_value_usd", "average", c("avg_order_value_usd"), fmt="usd", description=MEAN_OF_AVERAGES),
        ),
    )


def customer_lifetime_value_view(rpt_customer_lifetime_value: DataFrame) -> View:
    """View over the star lineage's customer lifetime report."""
    c = F.col
    return View(
        "customer_lifetime_value",
        rpt_customer_lifetime_value,
        dims(
            Dimension("customer_id", c("customer_id")),
            Dimension("country", c("country")),
            Dimension("plan", c("plan")),
            yesno("is_active", c("is_active")),
            Dimension("days_since_last_order", c("days_since_last_order")),
        ),
        measures(
            Measure("total_spend_usd", "sum", c("total_spend_usd"), fmt="usd"),
            Measure("total_orders", "sum", c("total_orders")),
            Measure("avg_order_value_usd", "average", c("avg_order_value_usd"), fmt="usd", description=MEAN_OF_AVERAGES),
        ),
    )


def orders_view(fct_orders: DataFrame) -> View:
    """View over the order fact; cancelled orders are included in its measures."""
    c = F.col
    return View(
        "orders",
        fct_orders,
        dims(
            Dimension("order_sk_id", c("order_sk_id"), hidden=True),
            Dimension("order_nk", c("order_nk"), "Order ID"),
            Dimension("customer_sk_id", c("customer_sk_id"), hidden=True),
            Dimension("product_sk_id", c("product_sk_id"), hidden=True),
            *timeframes("order", c("order_date"), DATE_FRAMES, is_date=True),
            Dimension("status", c("status")),
            Dimension("channel", c("channel")),
        ),
        measures(
            Measure("total_amount_usd", "sum", c("amount_usd"), fmt="usd"),
            Measure("order_count", "count", drill_fields=("order_nk", "status", "channel")),
        ),
    )


def customers_view(dim_customers: DataFrame) -> View:
    """Dimension-only view of customers with signup time frames."""
    c = F.col
    return View(
        "customers",
        dim_customers,
        dims(
            Dimension("customer_sk_id", c("customer_sk_id"), hidden=True),
            Dimension("customer_nk", c("customer_nk"), "Customer ID"),
            Dimension("email", c("email")),
            Dimension("country", c("country")),
            Dimension("plan", c("plan")),
            *timeframes("created", c("created_at")),
        ),
    )


def products_view(dim_products: DataFrame) -> View:
    """Dimension-only view of products; the active flag is the stored boolean."""
    c = F.col
    return View(
        "products",
        dim_products,
        dims(
            Dimension("product_sk_id", c("product_sk_id"), hidden=True),
            Dimension("product_nk", c("product_nk"), "Product ID"),
            Dimension("name", c("name")),
            Dimension("category", c("category")),
            Dimension("unit_price_usd", c("unit_price_usd"), fmt="usd"),
            Dimension("is_active", c("is_active")),
        ),
    )


# ---------------------------------------------------------------------------
# Reference SQL of the registered metric queries (DuckDB, over the raw tables)
# ---------------------------------------------------------------------------

_MART_MEASURES_SQL = (
    "CAST(sum(total_revenue_usd) AS DECIMAL(38,2)) AS total_revenue_usd, "
    "CAST(sum(order_count) AS BIGINT) AS order_count, avg(avg_order_value_usd) AS avg_order_value_usd"
)

EXPLORE_DAILY_REVENUE_TOTAL_SQL = with_ctes(_BOTH, f"SELECT {_MART_MEASURES_SQL} FROM mart_daily_revenue")

METRIC_QUERY_CHANNEL_COUNTRY_SQL = with_ctes(
    _BOTH,
    f"""
SELECT channel, country, {_MART_MEASURES_SQL} FROM mart_daily_revenue
WHERE year(date_day) = 2024 GROUP BY 1, 2 HAVING sum(total_revenue_usd) > 0
ORDER BY total_revenue_usd DESC, channel ASC NULLS LAST, country ASC NULLS LAST LIMIT 20
""",
)

EXPLORE_DAILY_REVENUE_WEEKLY_SQL = with_ctes(
    _BOTH,
    f"SELECT CAST(date_trunc('week', date_day) AS DATE) AS order_week, channel, {_MART_MEASURES_SQL} "
    "FROM mart_daily_revenue GROUP BY 1, 2",
)

EXPLORE_CLV_BY_PLAN_ACTIVITY_SQL = with_ctes(
    _BOTH,
    """
SELECT plan, coalesce(days_since_last_order <= 90, false) AS is_active_customer,
       CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(sum(total_spend_usd) AS DECIMAL(38,2)) AS total_spend_usd,
       avg(avg_order_value_usd) AS avg_order_value_usd
FROM mart_customer_lifetime_value GROUP BY 1, 2
""",
)

VIEW_DAILY_REVENUE_MONTHLY_SQL = with_ctes(
    _BOTH,
    """
SELECT CAST(date_trunc('month', date_day) AS DATE) AS date_month, country,
       CAST(sum(total_revenue_usd) AS DECIMAL(38,2)) AS total_revenue_usd,
       CAST(sum(order_count) AS BIGINT) AS total_order_count, avg(avg_order_value_usd) AS avg_order_value_usd
FROM agg_daily_revenue GROUP BY 1, 2
""",
)

VIEW_CLV_BY_COUNTRY_ACTIVITY_SQL = with_ctes(
    _BOTH,
    """
SELECT country, coalesce(is_active, false) AS is_active, CAST(sum(total_spend_usd) AS DECIMAL(38,2)) AS total_spend_usd,
       CAST(sum(total_orders) AS BIGINT) AS total_orders, avg(avg_order_value_usd) AS avg_order_value_usd
FROM rpt_customer_lifetime_value GROUP BY 1, 2
""",
)

VIEW_ORDERS_MONTHLY_STATUS_CHANNEL_SQL = with_ctes(
    _BOTH,
    """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, status, channel,
       CAST(sum(amount_usd) AS DECIMAL(38,2)) AS total_amount_usd, CAST(count(*) AS BIGINT) AS order_count
FROM fct_orders GROUP BY 1, 2, 3
""",
)

VIEW_CUSTOMERS_SIGNUP_FRAMES_SQL = with_ctes(
    _BOTH,
    f"""
SELECT DISTINCT customer_nk AS customer_id, email, country, plan,
       date_trunc('second', created_at) AS signup_time,
       {utc_date_sql('created_at')} AS signup_date,
       CAST(date_trunc('week', {utc_date_sql('created_at')}) AS DATE) AS signup_week,
       CAST(date_trunc('month', {utc_date_sql('created_at')}) AS DATE) AS signup_month,
       CAST(date_trunc('quarter', {utc_date_sql('created_at')}) AS DATE) AS signup_quarter,
       CAST(year({utc_date_sql('created_at')}) AS INTEGER) AS signup_year
FROM dim_customers
""",
)

VIEW_PRODUCTS_CATALOG_SQL = with_ctes(
    _BOTH,
    "SELECT DISTINCT product_nk AS product_id, name, category, unit_price_usd AS price, is_active FROM dim_products",
)

DRILL_ORDER_COUNT_CELL_SQL = with_ctes(
    _BOTH,
    """
SELECT DISTINCT order_nk, status, channel FROM fct_orders
WHERE order_date >= DATE '2024-03-01' AND order_date < DATE '2024-04-01' AND status = 'delivered' AND channel = 'paid'
""",
)
