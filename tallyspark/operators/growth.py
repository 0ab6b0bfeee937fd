"""Where revenue growth comes from: customers by their first channel, and customer movements from month to month.

Both take the current version of every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import cents_to_usd
from tallyspark.functions.time import month_start, utc_date
from tallyspark.operators.history import _VERSION_CTES
from tallyspark.operators.joins import key_salts, salted_join
from tallyspark.operators.marts import not_cancelled
from tallyspark.operators.staging import with_ctes

USD_SUM = "decimal(28,2)"
FIRST_DAYS = 90


def _bought(orders: DataFrame) -> DataFrame:
    """Orders that count as purchases of a known customer, with their net dollars (0 if the amount is missing)."""
    usd = F.coalesce(cents_to_usd(F.col("amount_cents") - F.col("discount_cents")), F.lit(0)).cast(USD_SUM)
    return orders.where(F.col("customer_nk_id").isNotNull() & not_cancelled(F.col("order_status"))).withColumn("usd", usd)


def acquisition_channel_value(orders: DataFrame) -> DataFrame:
    """New customers by month and channel of their first order, with repeat buyers and revenue of their first 90 days.

    Orders meet their customer's first one in a join whose large customers are
    spread over many partitions.
    """
    bought = _bought(orders)
    first = bought.groupBy("customer_nk_id").agg(F.min(F.struct("created_at", "order_nk_id", "acquisition_channel")).alias("first"))
    joined = salted_join(bought.select("customer_nk_id", "created_at", "usd"), first, "customer_nk_id", "customer_nk_id", key_salts(bought, "customer_nk_id"))
    early = joined.where(F.unix_micros("created_at") < F.unix_micros("first.created_at") + FIRST_DAYS * 86_400_000_000)
    customers = early.groupBy("customer_nk_id", "first").agg(F.count("*").alias("n"), F.sum("usd").alias("usd"))
    month = month_start(utc_date(F.col("first.created_at"))).alias("acquisition_month")
    return customers.groupBy(month, F.col("first.acquisition_channel").alias("channel")).agg(
        F.count("*").alias("new_customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"), F.sum("usd").cast(USD_SUM).alias("revenue_90d_usd")
    )


def monthly_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Each month's change in revenue by customer movement: new, back, up, down and lost.

    Orders are summed by customer and month first, so a window holds one row
    for each active month of a customer.
    """
    months = _bought(orders).groupBy("customer_nk_id", month_start(utc_date("created_at")).alias("month")).agg(F.sum("usd").cast(USD_SUM).alias("usd"))
    own = Window.partitionBy("customer_nk_id").orderBy("month")
    m = months.select("month", "usd", F.lag("month").over(own).alias("before"), F.lag("usd").over(own).alias("usd_before"), F.lead("month").over(own).alias("after"))
    last = months.agg(F.max("month")).first()[0]
    next_month = F.add_months("month", 1)
    stayed = F.col("before") == F.add_months("month", -1)
    kind = F.when(F.col("before").isNull(), "new").when(~stayed, "back").when(F.col("usd") >= F.col("usd_before"), "up").otherwise("down")
    active = F.struct(F.col("month").alias("month"), kind.alias("movement"), F.when(stayed, F.col("usd") - F.col("usd_before")).otherwise(F.col("usd")).cast(USD_SUM).alias("usd"))
    left = (F.col("after").isNull() | (F.col("after") > next_month)) & (next_month <= F.lit(last))
    lost = F.when(left, F.struct(next_month.alias("month"), F.lit("lost").alias("movement"), (-F.col("usd")).cast(USD_SUM).alias("usd")))
    moves = m.select(F.explode(F.array_compact(F.array(active, lost))).alias("e")).select("e.*")
    return moves.groupBy("month", "movement").agg(F.count("*").alias("customers"), F.sum("usd").cast(USD_SUM).alias("revenue_change_usd"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

_BOUGHT = {
    **_VERSION_CTES,
    "bought": "SELECT *, coalesce((amount_cents - discount_cents) * 0.01, 0) AS usd, date_trunc('month', created_at)::DATE AS m "
    "FROM current_state WHERE customer_nk_id IS NOT NULL AND order_status <> 'cancelled'",
}

ACQUISITION_CHANNEL_VALUE_SQL = with_ctes(
    {
        **_BOUGHT,
        "f": "SELECT customer_nk_id, created_at AS t, acquisition_channel AS c, m FROM bought QUALIFY row_number() OVER (PARTITION BY customer_nk_id ORDER BY created_at, order_nk_id) = 1",
        "p": "SELECT f.m, f.c, f.customer_nk_id, count(*) AS n, sum(usd) AS usd FROM f JOIN bought b ON f.customer_nk_id = b.customer_nk_id "
        "AND epoch_us(b.created_at) < epoch_us(f.t) + 90 * 86400000000 GROUP BY ALL",
    },
    "SELECT m AS acquisition_month, c AS channel, count(*) AS new_customers, count(*) FILTER (n > 1) AS repeat_customers, CAST(sum(usd) AS DECIMAL(28,2)) AS revenue_90d_usd FROM p GROUP BY ALL",
)

MONTHLY_REVENUE_BRIDGE_SQL = with_ctes(
    {
        **_BOUGHT,
        "a": "SELECT customer_nk_id AS c, m, sum(usd) AS usd FROM bought GROUP BY ALL",
        "firsts": "SELECT c, min(m) AS first FROM a GROUP BY c",
        "pairs": "SELECT coalesce(x.c, y.c) AS c, coalesce(x.m, CAST(y.m + INTERVAL 1 MONTH AS DATE)) AS m, x.usd AS now, y.usd AS before "
        "FROM a x FULL JOIN a y ON x.c = y.c AND x.m = CAST(y.m + INTERVAL 1 MONTH AS DATE)",
    },
    "SELECT m AS month, CASE WHEN now IS NULL THEN 'lost' WHEN m = first THEN 'new' WHEN before IS NULL THEN 'back' WHEN now >= before THEN 'up' ELSE 'down' END AS movement, "
    "count(*) AS customers, CAST(sum(coalesce(now, 0) - coalesce(before, 0)) AS DECIMAL(28,2)) AS revenue_change_usd "
    "FROM pairs JOIN firsts USING (c) WHERE m <= (SELECT max(m) FROM a) GROUP BY ALL",
)
