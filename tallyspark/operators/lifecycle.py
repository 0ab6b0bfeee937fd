"""Orders over time: the daily backlog, and how a day's revenue settles while its records still arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import cents_to_usd
from tallyspark.functions.time import utc_date
from tallyspark.operators.history import _VERSION_CTES, change_time, version_order, versions
from tallyspark.operators.marts import not_cancelled
from tallyspark.operators.staging import STG_ORDER_COLUMNS, with_ctes

OPEN_STATUSES = ("pending", "confirmed", "shipped")
USD_SUM = "decimal(28,2)"


def _days(spark, first: date, last: date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_day"))


def _usd(amount, discount):
    return F.coalesce(cents_to_usd(amount - discount), F.lit(0)).cast(USD_SUM)


def open_orders_daily(stg_snapshot: DataFrame, stg_changes: DataFrame, first: date, last: date) -> DataFrame:
    """Orders still open at the end of each day from ``first`` to ``last``, by status, with their net value.

    Every version of an order adds 1 on its day and takes 1 away on the day of
    the next version. Summed over the days these events give the backlog, so
    days are never joined with orders. Days without open orders appear with 0.
    """
    order = Window.partitionBy("order_nk_id").orderBy(version_order())
    v = versions(stg_snapshot, stg_changes).withColumn("until", F.lead(utc_date(change_time())).over(order))
    v = v.where(F.col("order_status").isin(*OPEN_STATUSES)).select("order_status", F.greatest(utc_date(change_time()), F.lit(first)).alias("since"), "until", _usd(F.col("amount_cents"), F.col("discount_cents")).alias("usd"))
    event = lambda day, sign: F.struct(F.col(day).alias("date_day"), F.lit(sign).alias("n"), (F.col("usd") * sign).cast(USD_SUM).alias("usd"))
    events = v.where(F.col("until").isNull() | (F.col("until") > F.col("since"))).select("order_status", F.explode(F.array(event("since", 1), event("until", -1))).alias("e"))
    moves = events.select("order_status", "e.*").where(F.col("date_day") <= last).groupBy("date_day", "order_status").agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"))
    grid = _days(stg_snapshot.sparkSession, first, last).withColumn("order_status", F.explode(F.array(*map(F.lit, OPEN_STATUSES))))
    so_far = Window.partitionBy("order_status").orderBy("date_day")  # one row for each day
    return grid.join(moves, ["date_day", "order_status"], "left").select(
        "date_day",
        "order_status",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce(F.sum("usd").over(so_far), F.lit(0)).cast(USD_SUM).alias("open_value_usd"),
    )


def revenue_settling_report(stg_snapshot: DataFrame, stg_changes: DataFrame, first: date, last: date, days_after=(1, 3, 7, 14, 30)) -> DataFrame:
    """Each day's revenue as it was known some days later, beside the final one.

    ``stg_changes`` carries ``extracted_at``. A running maximum over an order's
    versions by the day of their delivery gives its current version as known
    from that day until the next delivery. The snapshot is known from the start.
    """
    v = versions(stg_snapshot, None).withColumn("known", F.lit(date(1970, 1, 1)))
    v = v.unionByName(stg_changes.select(*STG_ORDER_COLUMNS, F.col("change_id").alias("last_change_id"), F.lit(1).alias("is_change"), utc_date("extracted_at").alias("known")))
    delivered = v.groupBy("order_nk_id", "known").agg(F.max(version_order()).alias("v"))
    order = Window.partitionBy("order_nk_id").orderBy("known")
    current = delivered.select("known", F.lead("known").over(order).alias("until"), F.max("v").over(order).alias("v"))
    kept = current.where(not_cancelled(F.col("v.s"))).select("known", "until", utc_date(F.col("v.created_at")).alias("date_day"), _usd(F.col("v.amount_cents"), F.col("v.discount_cents")).alias("usd"))
    kept = kept.where(F.col("date_day").between(first, last))
    zero, columns = F.lit(0).cast(USD_SUM), []
    for k in days_after:
        seen = (F.date_add("date_day", k) >= F.col("known")) & (F.col("until").isNull() | (F.date_add("date_day", k) < F.col("until")))
        columns += [F.count_if(seen).alias(f"n{k}"), F.sum(F.when(seen, F.col("usd")).otherwise(zero)).alias(f"usd{k}")]
    daily = kept.groupBy("date_day").agg(*columns, F.sum(F.when(F.col("until").isNull(), F.col("usd")).otherwise(zero)).alias("final"))
    full = _days(stg_snapshot.sparkSession, first, last).join(daily, "date_day", "left")
    rows = full.select("date_day", F.coalesce("final", zero).cast(USD_SUM).alias("final"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("days_after"), F.coalesce(f"n{k}", F.lit(0)).cast("bigint").alias("order_count"), F.coalesce(f"usd{k}", zero).cast(USD_SUM).alias("usd")) for k in days_after
    ])).alias("r"))
    share = F.when(F.col("final") != 0, F.col("r.usd").cast("double") / F.col("final").cast("double"))
    return rows.select("date_day", "r.days_after", "r.order_count", F.col("r.usd").alias("revenue_usd"), F.col("final").alias("final_revenue_usd"), share.alias("share_of_final"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({0}) / 86400000000.0) AS INTEGER))"
_LATEST = "coalesce(updated_at, created_at) DESC, is_change DESC, last_change_id DESC NULLS LAST, order_status DESC NULLS LAST"
_VALUE = "CAST(coalesce(sum((amount_cents - discount_cents) * 0.01), 0) AS DECIMAL(28,2))"

OPEN_ORDERS_DAILY_SQL = with_ctes(
    {
        **{k: _VERSION_CTES[k] for k in _VERSION_CTES if k != "current_state"},
        "days": "SELECT DATE '2025-07-01' + CAST(i AS INTEGER) AS d FROM range(92) t(i)",
        "st": "SELECT unnest(['pending', 'confirmed', 'shipped']) AS s",
        "at_end": f"SELECT d, c.* FROM days, candidates c WHERE {_UTC_DAY.format('coalesce(updated_at, created_at)')} <= d "
        f"QUALIFY row_number() OVER (PARTITION BY d, order_nk_id ORDER BY {_LATEST}) = 1",
        "n": f"SELECT d, order_status, count(*) AS n, {_VALUE} AS usd FROM at_end GROUP BY ALL",
    },
    "SELECT g.d AS date_day, g.s AS order_status, coalesce(n.n, 0) AS open_orders, coalesce(n.usd, 0) AS open_value_usd FROM (SELECT * FROM days, st) g LEFT JOIN n ON n.d = g.d AND n.order_status = g.s",
)

_KNOWN = """SELECT *, DATE '1970-01-01' AS known FROM candidates WHERE is_change = 0
UNION ALL SELECT c.*, {day} FROM candidates c JOIN (SELECT DISTINCT change_id, extracted_at FROM order_changes) e ON c.last_change_id = e.change_id"""

REVENUE_SETTLING_REPORT_SQL = with_ctes(
    {
        **{k: _VERSION_CTES[k] for k in _VERSION_CTES if k != "current_state"},
        "known_rows": _KNOWN.format(day=_UTC_DAY.format("extracted_at")),
        "grid": "SELECT DATE '2025-07-01' + CAST(i AS INTEGER) AS d, k FROM range(62) t(i), (SELECT unnest([1, 3, 7, 14, 30, 100000]) AS k)",
        "horizons": "SELECT DISTINCT d + k AS h FROM grid",
        "as_known": f"SELECT h, r.* FROM horizons, known_rows r WHERE known <= h QUALIFY row_number() OVER (PARTITION BY h, order_nk_id ORDER BY {_LATEST}) = 1",
        "per": f"SELECT h, {_UTC_DAY.format('created_at')} AS d, count(*) AS n, {_VALUE} AS usd FROM as_known WHERE order_status <> 'cancelled' GROUP BY ALL",
        "r": "SELECT g.d, g.k, coalesce(n, 0) AS n, coalesce(usd, 0) AS usd FROM grid g LEFT JOIN per p ON p.h = g.d + g.k AND p.d = g.d",
    },
    "SELECT r.d AS date_day, r.k AS days_after, r.n AS order_count, r.usd AS revenue_usd, f.usd AS final_revenue_usd, "
    "CASE WHEN f.usd <> 0 THEN CAST(r.usd AS DOUBLE) / CAST(f.usd AS DOUBLE) END AS share_of_final FROM r JOIN r f ON r.d = f.d AND f.k = 100000 WHERE r.k < 100000",
)
