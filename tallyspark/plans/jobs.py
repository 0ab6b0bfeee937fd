"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw extracts as ``shop_orders``, ``shop_customers``,
``shop_products`` and ``order_changes`` Parquet tables. Jobs that store
tables write them below a fresh folder in the session's shared checkpoint
folder and return what they stored, read back. All jobs evaluate time
against :data:`AS_OF`, the instant the extracts are evaluated at.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import analysis, approx, baskets, growth, history, identity, lifecycle, marts, metrics, quality, staging, views
from tallyspark.operators import models as models_
from tallyspark.operators.joins import md5_keys
from tallyspark.operators.quality import STAGING_ROLES, run_checks
from tallyspark.plans import build, incremental, nightly, quarantine
from tallyspark.plans.models import ShopModels
from tallyspark.sinks.workspace import run_directory
from tallyspark.sources import changes
from tallyspark.sources.catalog import SourceConfig, read_source
from tallyspark.streaming.order_state import OrderStateStream

# Evaluation instant of the shop extracts (the snapshot day, 18:00 UTC).
AS_OF = datetime(2025, 7, 1, 18, 0, 0, tzinfo=timezone.utc)


# Spark lists a partitioned table's folders with one task per folder (up to
# this setting's default of 10000); day-partitioned tables have thousands of
# small folders, so listing is capped at the cluster's parallelism.
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def prepare_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on (idempotent)."""
    current = spark.conf.get(_LISTING, "10000")
    wanted = max(spark.sparkContext.defaultParallelism, 1)
    if int(current) > wanted:
        spark.conf.set(_LISTING, str(wanted))


def shop_models(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> ShopModels:
    prepare_session(spark)
    return ShopModels(spark, SourceConfig.for_directory(data_dir), as_of)


def warehouse(spark: SparkSession, name: str) -> build.Warehouse:
    return build.Warehouse(run_directory(spark, name))


# ---------------------------------------------------------------------------
# Sources and staging
# ---------------------------------------------------------------------------


def source_scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logical source ``raw.orders`` with its declared columns."""
    return read_source(spark, SourceConfig.for_directory(data_dir), "raw.orders")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyspark.sinks.tables import publish_view

    return publish_view(shop_models(spark, data_dir).stg_orders, "stg_orders")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyspark.sinks.tables import publish_view

    return publish_view(shop_models(spark, data_dir).stg_customers, "stg_customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyspark.sinks.tables import publish_view

    return publish_view(shop_models(spark, data_dir).stg_products, "stg_products")


def conform_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the change extracts by naming convention, keyed by ``change_id``."""
    from tallyspark.operators.staging import conform

    return conform(spark.read.parquet(f"{data_dir.rstrip('/')}/order_changes.parquet"), "change_id")


# ---------------------------------------------------------------------------
# Intermediate models
# ---------------------------------------------------------------------------


def surrogate_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of every distinct customer id value of the raw orders (NULL included)."""
    from tallyspark.functions.keys import surrogate_key

    raw = shop_models(spark, data_dir).raw_orders
    ids = raw.select("customer_id").distinct()
    return ids.select("customer_id", surrogate_key(F.col("customer_id")).alias("customer_sk_id"))


def int_orders_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_models(spark, data_dir).int_orders_prep


def int_products_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_models(spark, data_dir).int_products_prep


def int_orders_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_models(spark, data_dir).int_orders_net


def int_customers_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_models(spark, data_dir).int_customers_prep


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_models(spark, data_dir).int_orders_enriched


def customer_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_last_order(shop_models(spark, data_dir).stg_orders)


# ---------------------------------------------------------------------------
# Stored builds
# ---------------------------------------------------------------------------


def build_mart_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: raw tables to the day-partitioned daily revenue mart, stored and checked."""
    models = shop_models(spark, data_dir)
    stored, _ = build.build_mart_daily_revenue(spark, models, warehouse(spark, "daily-revenue"))
    return stored


def _build_one(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    stored, _ = build.build_table(spark, shop_models(spark, data_dir), warehouse(spark, model), model)
    return stored


def build_mart_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "mart_customer_lifetime_value")


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "dim_customers")


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "dim_products")


def build_fct_orders_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "fct_orders")


def build_agg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "agg_daily_revenue")


def build_rpt_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "rpt_customer_lifetime_value")


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen models in dependency order, stored by layer, with a per-model summary."""
    result = build.build_all(spark, shop_models(spark, data_dir), warehouse(spark, "project"))
    return result.summary


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every checked model, then run the 46 declared checks: one row per check."""
    result = build.build_all(spark, shop_models(spark, data_dir), warehouse(spark, "quality"))
    return result.checks


def backfill_daily_revenue_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild March 2024 of the stored daily mart in place; returns those days."""
    models = shop_models(spark, data_dir)
    wh = warehouse(spark, "backfill")
    build.build_mart_daily_revenue(spark, models, wh)
    days, _ = build.backfill_daily_revenue(
        spark, models, wh.path("mart_daily_revenue"), date(2024, 3, 1), date(2024, 3, 31)
    )
    return days


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------


def check_null_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null(shop_models(spark, data_dir).stg_orders, "product_nk_id")


def check_duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique(shop_models(spark, data_dir).stg_customers, "customer_nk_id")


def check_accepted_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_values(shop_models(spark, data_dir).stg_orders, "order_status", quality.ORDER_STATUSES)


def check_orders_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return quality.relationships(m.stg_orders, "customer_nk_id", m.stg_customers, "customer_nk_id")


def check_daily_revenue_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the daily mart breaking any of its three declared rules, one row per broken rule."""
    mart = shop_models(spark, data_dir).mart_daily_revenue
    rules = [c.target for c in quality.checks_for("mart_daily_revenue") if c.check == quality.EXPRESSION]
    return quality.rule_violations(mart, rules)


def role_based_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    tables = {"stg_orders": m.stg_orders, "stg_customers": m.stg_customers, "stg_products": m.stg_products}
    return run_checks(tables, STAGING_ROLES.checks())


# ---------------------------------------------------------------------------
# Incremental loads
# ---------------------------------------------------------------------------


def load_fct_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full fact from the snapshot, then every change batch merged behind the created_at mark."""
    m = shop_models(spark, data_dir)
    path = warehouse(spark, "fct-incremental").path("fct_orders")
    return incremental.load_fact_incrementally(spark, m, m.raw_order_changes, path, cursor=incremental.CREATED_AT)


def load_fct_orders_by_update_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the incremental load, with the change time ``coalesce(updated_at, created_at)`` as cursor."""
    m = shop_models(spark, data_dir)
    path = warehouse(spark, "fct-update-cursor").path("fct_orders")
    return incremental.load_fact_incrementally(spark, m, m.raw_order_changes, path, cursor=incremental.UPDATE_CURSOR)


def full_refresh_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact after incremental loads, replaced whole by one from every order's current version."""
    m = shop_models(spark, data_dir)
    path, changes = warehouse(spark, "fct-refresh").path("fct_orders"), m.raw_order_changes
    # the snapshot, the load and the refresh look up ids of the same orders, so these are matched with the dimensions once
    m = m.with_orders(m.stg_orders, history.versions(m.stg_orders, incremental.staged_changes(changes)))
    incremental.load_fact_incrementally(spark, m, changes, path, unmatched=m.unmatched_ids)
    return incremental.refresh_fact(spark, m, changes, path, unmatched=m.unmatched_ids)


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue after three nights on one warehouse: the snapshot, the first half of the change batches, then the rest."""
    m, wh = shop_models(spark, data_dir), warehouse(spark, "nightly")
    batches = incremental.delivered_batches(m.raw_order_changes)
    for last in (0, len(batches) // 2, len(batches)):
        delivered = m.raw_order_changes.where(F.col("batch_id").isin(batches[:last]))
        tables = nightly.nightly_run(spark, m, delivered, wh)
    return tables["agg_daily_revenue"]


def late_order_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return incremental.skipped_change_rows(m.stg_orders, m.raw_order_changes)


def orders_new_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return incremental.rows_new_since_mark(m.stg_orders, m.raw_order_changes)


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------


def revenue_by_category_and_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    salts = {"customer_sk_id": md5_keys(m.customer_salts), "product_sk_id": md5_keys(m.product_salts)}
    return analysis.revenue_by_category_and_plan(m.fct_orders, m.dim_customers, m.dim_products, salts)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 customer rows by lifetime spend (marts lineage)."""
    clv = shop_models(spark, data_dir).mart_customer_lifetime_value
    order = [
        F.col("total_spend_usd").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("plan").asc_nulls_last(),
    ]
    return analysis.top_rows(clv, order, 100)


def lineage_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return analysis.lineage_revenue_reconciliation(m.mart_daily_revenue, m.agg_daily_revenue)


def clv_lineage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return analysis.clv_lineage_reconciliation(m.mart_customer_lifetime_value, m.rpt_customer_lifetime_value)


def active_flag_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return analysis.active_flag_disagreement(m.int_customers_prep, m.as_of)


def revenue_by_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.revenue_by_category_daily(shop_models(spark, data_dir).int_orders_enriched)


def monthly_revenue_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return analysis.monthly_revenue_by_signup_cohort(m.fct_orders, m.dim_customers, md5_keys(m.customer_salts))


def top_products_by_revenue_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.top_products_by_revenue_per_category(shop_models(spark, data_dir).int_orders_enriched, 10)


def discount_share_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.discount_share_by_channel_month(shop_models(spark, data_dir).stg_orders)


# ---------------------------------------------------------------------------
# Metric queries over the semantic views
# ---------------------------------------------------------------------------

_MART_MEASURES = ("total_revenue_usd", "order_count", "avg_order_value_usd")


def _cast_measures(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])


_SUM_USD = {"total_revenue_usd": "decimal(38,2)", "total_spend_usd": "decimal(38,2)", "total_amount_usd": "decimal(38,2)"}


def explore_daily_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.daily_revenue_explore(shop_models(spark, data_dir).mart_daily_revenue)
    return _cast_measures(metrics.query(v, [], _MART_MEASURES), {**_SUM_USD, "order_count": "bigint"})


def metric_query_channel_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-2024 daily revenue by channel and country: positive revenue only, top 20 by revenue."""
    v = views.daily_revenue_explore(shop_models(spark, data_dir).mart_daily_revenue)
    q = metrics.query(
        v,
        ["channel", "country"],
        _MART_MEASURES,
        where=F.col("date_day_year") == 2024,
        having=F.col("total_revenue_usd") > 0,
        order_by=[("total_revenue_usd", "desc"), "channel", "country"],
        limit=20,
    )
    return _cast_measures(q, {**_SUM_USD, "order_count": "bigint"})


def explore_daily_revenue_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.daily_revenue_explore(shop_models(spark, data_dir).mart_daily_revenue)
    q = metrics.query(v, ["date_day_week", "channel"], _MART_MEASURES)
    return _cast_measures(q.withColumnRenamed("date_day_week", "order_week"), {**_SUM_USD, "order_count": "bigint"})


def explore_clv_by_plan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.customer_lifetime_value_explore(shop_models(spark, data_dir).mart_customer_lifetime_value)
    q = metrics.query(v, ["plan", "is_active_customer"], ["total_orders", "total_spend_usd", "avg_order_value_usd"])
    return _cast_measures(q, {**_SUM_USD, "total_orders": "bigint"})


def view_daily_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.daily_revenue_view(shop_models(spark, data_dir).agg_daily_revenue)
    q = metrics.query(v, ["date_day_month", "country"], ["total_revenue_usd", "total_order_count", "avg_order_value_usd"])
    return _cast_measures(q.withColumnRenamed("date_day_month", "date_month"), {**_SUM_USD, "total_order_count": "bigint"})


def view_clv_by_country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.customer_lifetime_value_view(shop_models(spark, data_dir).rpt_customer_lifetime_value)
    q = metrics.query(v, ["country", "is_active"], ["total_spend_usd", "total_orders", "avg_order_value_usd"])
    return _cast_measures(q, {**_SUM_USD, "total_orders": "bigint"})


def view_orders_monthly_status_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.orders_view(shop_models(spark, data_dir).fct_orders)
    q = metrics.query(v, ["order_month", "status", "channel"], ["total_amount_usd", "order_count"])
    return _cast_measures(q, {**_SUM_USD, "order_count": "bigint"})


def view_customers_signup_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.customers_view(shop_models(spark, data_dir).dim_customers)
    frames = ["created_time", "created_date", "created_week", "created_month", "created_quarter", "created_year"]
    q = metrics.query(v, ["customer_nk", "email", "country", "plan", *frames])
    return q.select(
        F.col("customer_nk").alias("customer_id"),
        "email",
        "country",
        "plan",
        *[F.col(f).alias(f.replace("created_", "signup_")) for f in frames],
    )


def view_products_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    v = views.products_view(shop_models(spark, data_dir).dim_products)
    q = metrics.query(v, ["product_nk", "name", "category", "unit_price_usd", "is_active"])
    return q.select(
        F.col("product_nk").alias("product_id"), "name", "category", F.col("unit_price_usd").alias("price"), "is_active"
    )


def drill_order_count_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders behind the March 2024 / delivered / paid cell of the orders view."""
    v = views.orders_view(shop_models(spark, data_dir).fct_orders)
    return metrics.drill(v, "order_count", {"order_month": date(2024, 3, 1), "status": "delivered", "channel": "paid"})


# ---------------------------------------------------------------------------
# Change feed: ingestion, order state, history and streaming
# ---------------------------------------------------------------------------

# Versions whose change time is more than this behind the latest change time
# of earlier extracts are dropped by the watermarked revenue stream.
LATENESS_MICROS = 2 * 86_400_000_000


def _ingested_changes(spark: SparkSession, m: ShopModels, root: str) -> str:
    path = f"{root}/raw/order_changes"
    changes.ingest_change_batches(spark, m.raw_order_changes, path)
    return path


def ingest_order_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once ingestion of every change extract into a batch-partitioned raw table."""
    m = shop_models(spark, data_dir)
    root = run_directory(spark, "ingest")
    return changes.ingest_change_batches(spark, m.raw_order_changes, f"{root}/raw/order_changes")


def _order_stream(spark: SparkSession, data_dir: str, name: str, revenue: bool, lateness: int | None = None):
    m = shop_models(spark, data_dir)
    root = run_directory(spark, name)
    s = OrderStateStream(
        spark,
        m,
        changes_path=_ingested_changes(spark, m, root),
        state_path=f"{root}/state/order_state",
        checkpoint_path=f"{root}/_checkpoints/{name}",
        revenue_path=f"{root}/marts/stream_daily_revenue" if revenue else None,
        late_path=f"{root}/reports/late_order_versions" if lateness else None,
        lateness_micros=lateness,
    )
    s.run()
    return s


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every order after streaming the whole change feed over the snapshot."""
    return _order_stream(spark, data_dir, "order-state", revenue=False).state()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue kept current by the order-state stream."""
    return _order_stream(spark, data_dir, "stream-revenue", revenue=True).revenue()


def stream_late_order_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue by the stream with a two-day lateness bound; late versions are reported separately."""
    return _order_stream(spark, data_dir, "stream-watermark", revenue=True, lateness=LATENESS_MICROS).revenue()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 status history of every order, stored and read back."""
    m = shop_models(spark, data_dir)
    h = history.status_history(m.stg_orders, incremental.staged_changes(m.raw_order_changes))
    path = f"{run_directory(spark, 'history')}/core/order_status_history"
    h.repartition("order_nk_id").sortWithinPartitions("order_nk_id", "valid_from").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_vs_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status in the incrementally loaded fact differs from their current status."""
    m = shop_models(spark, data_dir)
    fact = load_fct_orders_incremental(spark, data_dir)
    state = history.current_statuses(m.stg_orders, incremental.staged_changes(m.raw_order_changes))
    return analysis.fact_vs_state(fact, state)


# ---------------------------------------------------------------------------
# Identity resolution and approximate aggregates
# ---------------------------------------------------------------------------


def customer_email_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.resolve_identities(shop_models(spark, data_dir).stg_customers)


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_customers_daily(shop_models(spark, data_dir).stg_orders)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.order_value_percentiles(shop_models(spark, data_dir).stg_orders)


def approx_top_products_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(shop_models(spark, data_dir).stg_orders, "product_nk_id", 0.01)


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

# Orders before this instant train the cancellation model; orders placed in
# the following five months are scored.
CANCEL_TRAIN_BEFORE = datetime(2025, 1, 1, tzinfo=timezone.utc)
CANCEL_SCORE_UNTIL = datetime(2025, 6, 1, tzinfo=timezone.utc)
# Repeat purchase: customers known at the cutoff, outcome over the next quarter.
REPEAT_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)
REPEAT_HORIZON = timedelta(days=91)


def order_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past final orders, store the model, score orders placed January to May 2025."""
    m = shop_models(spark, data_dir)
    path = f"{run_directory(spark, 'models')}/order_cancellation"
    models_.train_cancellation_model(m.stg_orders, m.stg_customers, m.stg_products, CANCEL_TRAIN_BEFORE, path)
    return models_.score_cancellations(
        path, m.stg_orders, m.stg_customers, m.stg_products, CANCEL_TRAIN_BEFORE, CANCEL_TRAIN_BEFORE, CANCEL_SCORE_UNTIL
    )


def customer_repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    path = f"{run_directory(spark, 'models')}/repeat_purchase"
    return models_.repeat_purchase_scores(m.stg_orders, m.stg_customers, REPEAT_CUTOFF, REPEAT_HORIZON, path)


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means spend, frequency and recency segments over the lifetime value mart."""
    return models_.spend_segments(shop_models(spark, data_dir).mart_customer_lifetime_value)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, daily revenue forecast for July 2025 from the mart's history through June."""
    mart = shop_models(spark, data_dir).mart_daily_revenue
    return models_.forecast_daily_revenue(mart, datetime(2025, 6, 30, tzinfo=timezone.utc))


# ---------------------------------------------------------------------------
# Further analyses
# ---------------------------------------------------------------------------


def revenue_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime orders and revenue per resolved customer identity (ids linked by shared e-mail)."""
    m = shop_models(spark, data_dir)
    return identity.revenue_by_identity(identity.resolve_identities(m.stg_customers), m.int_orders_prep)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly status transition counts over the snapshot and change feed history."""
    m = shop_models(spark, data_dir)
    return history.status_transitions(history.status_history(m.stg_orders, incremental.staged_changes(m.raw_order_changes)))


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders open at each day's end, July to September 2025."""
    m = shop_models(spark, data_dir)
    return lifecycle.open_orders_daily(m.stg_orders, incremental.staged_changes(m.raw_order_changes), date(2025, 7, 1), date(2025, 9, 30))


def revenue_settling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the revenue of each day of July and August 2025 moved after it was first known."""
    m = shop_models(spark, data_dir)
    changes = staging.stg_orders(m.raw_order_changes, keep=("change_id", "extracted_at"))
    return lifecycle.revenue_settling_report(m.stg_orders, changes, date(2025, 7, 1), date(2025, 8, 31))


def _current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    m = shop_models(spark, data_dir)
    return history.current_order_state(m.stg_orders, incremental.staged_changes(m.raw_order_changes))


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers won through each channel brought in their first 90 days."""
    return growth.acquisition_channel_value(_current_orders(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue changes by customer movement."""
    return growth.monthly_revenue_bridge(_current_orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least 0.2% of all buyers bought both."""
    return baskets.products_bought_together(shop_models(spark, data_dir).stg_orders)


def quarantine_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the whole change feed and returns the rules that records held back break."""
    m = shop_models(spark, data_dir)
    path = f"{run_directory(spark, 'quarantine')}/quality/judged_order_changes"
    return quarantine.broken_rules(quarantine.quarantine_changes(spark, m.raw_order_changes, m.stg_customers, m.stg_products, path))


# ---------------------------------------------------------------------------
# Sink and report operators on their own
# ---------------------------------------------------------------------------


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched orders as a named view (nothing stored) and query it by name."""
    from tallyspark.sinks.tables import publish_view

    publish_view(shop_models(spark, data_dir).int_orders_enriched, "int_orders_enriched")
    return spark.table("int_orders_enriched")


def partitioned_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order fact partitioned by order month and clustered by customer key; read it back."""
    from tallyspark.sinks.tables import write_table

    path = f"{run_directory(spark, 'monthly-fact')}/core/fct_orders_by_month"
    write_table(
        shop_models(spark, data_dir).fct_orders_by("month"),
        path,
        partition_by="order_date",
        granularity="month",
        cluster_by=("customer_sk_id",),
        balance="kept",
    )
    return spark.read.parquet(path)


def metric_usd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly revenue explore rendered for export: labels applied, dollar measures as text."""
    v = views.daily_revenue_explore(shop_models(spark, data_dir).mart_daily_revenue)
    q = metrics.query(v, ["date_day_week", "channel"], _MART_MEASURES, order_by=["date_day_week", "channel"])
    return metrics.format_report(q, v)
