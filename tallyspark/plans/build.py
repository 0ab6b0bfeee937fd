"""Stored builds: replace tables by layer, run their checks, summarise.

Staging models are published as named views, intermediate models stay
unstored (Spark inlines them into each consumer), dimensions, the fact,
marts and reports are replaced in full. The daily mart is partitioned by day
and clustered by channel and country; the fact is partitioned by order date
and clustered by customer key. Models that read a stored model read it back
from storage rather than recomputing it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.time import timestamp_literal
from tallyspark.operators import joins, star
from tallyspark.operators.analysis import _BOTH
from tallyspark.operators.quality import checks_sql
from tallyspark.operators.staging import with_ctes
from tallyspark.operators.quality import DECLARED_CHECKS, checks_for, run_checks
from tallyspark.plans.models import ShopModels
from tallyspark.sinks.journal import SWAP, Journal, finish_open_swap, stage_rows
from tallyspark.sinks.tables import publish_view, write_table

log = logging.getLogger(__name__)

LAYERS = {
    "dim_customers": "core",
    "dim_products": "core",
    "fct_orders": "core",
    "mart_daily_revenue": "marts",
    "mart_customer_lifetime_value": "marts",
    "agg_daily_revenue": "reports",
    "rpt_customer_lifetime_value": "reports",
    "run_results": "checks",
}

# Physical layout of the stored models: (partition column, cluster keys, balance).
# The mart is an aggregate (small days); the fact is large, so its days are
# rebalanced across tasks by adaptive execution, before its keys are hashed.
LAYOUT = {
    "mart_daily_revenue": ("date_day", ("channel", "country"), "hash"),
    "fct_orders": ("order_date", ("customer_sk_id",), "kept"),
}


@dataclass(frozen=True)
class Warehouse:
    """Locations of stored models below one root folder, by layer."""

    root: str

    def path(self, model: str) -> str:
        return f"{self.root.rstrip('/')}/{LAYERS.get(model, 'other')}/{model}"


def store(spark: SparkSession, df: DataFrame, wh: Warehouse, model: str) -> DataFrame:
    """Replace a model's table and return it read back from storage."""
    part, cluster, balance = LAYOUT.get(model, (None, (), "hash"))
    path = write_table(df, wh.path(model), partition_by=part, cluster_by=cluster, balance=balance)
    return spark.read.parquet(path).select(*df.columns)


def report_checks(report: DataFrame, what: str) -> list:
    """Collect a (small) check report and log its failures; never raises."""
    rows = report.collect()
    for r in rows:
        if not r["passed"]:
            log.warning("%s: check %s(%s) on %s failed %d times", what, r["check"], r["target"], r["model"], r["failures"])
    return rows


def build_mart_daily_revenue(spark: SparkSession, models: ShopModels, wh: Warehouse) -> tuple[DataFrame, list]:
    """Replace the day-partitioned daily revenue mart and run its seven checks."""
    stored = store(spark, models.mart_daily_revenue, wh, "mart_daily_revenue")
    rows = report_checks(run_checks({"mart_daily_revenue": stored}, checks_for("mart_daily_revenue")), "mart_daily_revenue")
    return stored, rows


def build_table(spark: SparkSession, models: ShopModels, wh: Warehouse, model: str) -> tuple[DataFrame, list]:
    """Replace one stored model and run its declared checks (relationship parents built lazily)."""
    stored = store(spark, models.fct_orders_by() if model == "fct_orders" else models.model(model), wh, model)
    checks = checks_for(model)
    tables = {model: stored, "dim_customers": models.dim_customers, "dim_products": models.dim_products}
    tables[model] = stored
    rows = report_checks(run_checks(tables, checks), model) if checks else []
    return stored, rows


@dataclass
class ProjectBuild:
    tables: dict[str, DataFrame]
    checks: DataFrame
    summary: DataFrame


def build_all(spark: SparkSession, models: ShopModels, wh: Warehouse) -> ProjectBuild:
    """Build all fifteen models in dependency order, run the 46 checks, summarise.

    Returns the models (stored ones read back), the stored check report and
    a per-model summary of row counts and check failures.
    """
    t: dict[str, DataFrame] = {}
    for name in ShopModels.STAGING:
        t[name] = publish_view(models.model(name), name)
    for name in ShopModels.INTERMEDIATE:
        t[name] = models.model(name)
    t["dim_customers"] = store(spark, models.dim_customers, wh, "dim_customers")
    t["dim_products"] = store(spark, models.dim_products, wh, "dim_products")
    t["fct_orders"] = store(spark, models.fct_orders_by(), wh, "fct_orders")
    t["mart_daily_revenue"] = store(spark, models.mart_daily_revenue, wh, "mart_daily_revenue")
    t["mart_customer_lifetime_value"] = store(
        spark, models.mart_customer_lifetime_value, wh, "mart_customer_lifetime_value"
    )
    t["agg_daily_revenue"] = store(
        spark,
        star.agg_daily_revenue(
            t["fct_orders"], t["dim_customers"], joins.md5_keys(models.customer_salts)
        ),
        wh,
        "agg_daily_revenue",
    )
    t["rpt_customer_lifetime_value"] = store(
        spark,
        star.rpt_customer_lifetime_value(t["fct_orders"], t["dim_customers"], models.as_of),
        wh,
        "rpt_customer_lifetime_value",
    )
    check_path = f"{wh.root.rstrip('/')}/checks/run_results"
    run_checks(t, DECLARED_CHECKS).coalesce(1).write.mode("overwrite").parquet(check_path)
    checks = spark.read.parquet(check_path)
    report_checks(checks, "project build")
    counts = None
    for name in ShopModels.ALL:
        rows = models.enriched_rows if name == "int_orders_enriched" else t[name]
        c = rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    failures = checks.groupBy("model").agg(F.sum("failures").alias("check_failures"))
    summary = counts.join(failures, "model", "left").select(
        "model",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.coalesce(F.col("check_failures"), F.lit(0)).cast("bigint").alias("check_failures"),
    )
    return ProjectBuild(t, checks, summary)


def _day_start(d: date):
    return timestamp_literal(datetime.combine(d, time(0), tzinfo=timezone.utc))


def backfill_daily_revenue(
    spark: SparkSession, models: ShopModels, path: str, first_day: date, last_day: date
) -> tuple[DataFrame, list]:
    """Recompute the day-partitioned daily mart for ``first_day..last_day`` in place.

    Orders are filtered on ``created_at`` before anything else (the range is
    pushed to the order scan); a day's revenue and distinct counts only
    involve that day's rows, so the restricted build equals the full build
    on those days. Only the range's day partitions are rewritten; a day that
    no longer has rows is dropped. A backfill that stopped while it replaced
    days is completed by the next one. The mart's checks run on the new days.
    """
    lo, hi = _day_start(first_day), _day_start(last_day + timedelta(days=1))
    in_range = models.stg_orders.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    sub = models.with_orders(in_range)
    fresh, journal = sub.mart_daily_revenue, Journal(spark, path)
    finish_open_swap(journal, path, "date_day", ("channel", "country"))
    stage_rows(journal, fresh, "date_day", ("channel", "country"), "hash")
    journal.start(SWAP, partitions=[first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)])
    finish_open_swap(journal, path, "date_day", ("channel", "country"))
    table = spark.read.parquet(path).select(*fresh.columns)
    replaced = table.where((F.col("date_day") >= F.lit(first_day)) & (F.col("date_day") <= F.lit(last_day)))
    rows = report_checks(run_checks({"mart_daily_revenue": replaced}, checks_for("mart_daily_revenue")), "backfill")
    return replaced, rows


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

QUALITY_SUITE_SQL = with_ctes(_BOTH, checks_sql(DECLARED_CHECKS))

PROJECT_SUMMARY_SQL = with_ctes(
    {
        **_BOTH,
        "checks": checks_sql(DECLARED_CHECKS),
        "counts": "\nUNION ALL\n".join(f"SELECT '{m}' AS model, count(*) AS row_count FROM {m}" for m in ShopModels.ALL),
    },
    "SELECT c.model, CAST(c.row_count AS BIGINT) AS row_count, CAST(coalesce(sum(k.failures), 0) AS BIGINT) AS check_failures "
    "FROM counts c LEFT JOIN checks k ON c.model = k.model GROUP BY c.model, c.row_count",
)
