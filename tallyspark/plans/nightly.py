"""The nightly run of one lasting warehouse.

Every table has a fixed place below the warehouse's root, by layer, so each run
finds what the last one stored. The first run stores both dimensions and the
order fact from the snapshot. Later runs apply the change batches that are new
to the fact, replace the dimensions and rebuild both reports from the stored
fact. A run that was stopped needs no repair: the next one completes the fact by
its journal and replaces the other tables as always.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import star
from tallyspark.operators.joins import md5_keys
from tallyspark.operators.quality import checks_for, run_checks
from tallyspark.plans.build import Warehouse, report_checks, store
from tallyspark.plans.incremental import complete_fact, load_fact_incrementally
from tallyspark.plans.models import ShopModels
from tallyspark.sinks.journal import Journal

TABLES = ("dim_customers", "dim_products", "fct_orders", "agg_daily_revenue", "rpt_customer_lifetime_value")


def nightly_run(spark: SparkSession, models: ShopModels, raw_changes: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Brings all tables of the warehouse up to date, checks them and returns them read back, by name.

    Failed checks are logged and kept in the warehouse's table ``run_results``
    with the run's time; they do not stop the run. A run without new batches
    changes no row of the fact or the daily report.
    """
    path = wh.path("fct_orders")
    journal = Journal(spark, path)
    first = not journal.done and journal.open is None
    if first:
        complete_fact(spark, models, raw_changes, path)
    else:
        load_fact_incrementally(spark, models, raw_changes, path, check=False)  # checked below with the other tables
    tables = {name: store(spark, models.model(name), wh, name) for name in ("dim_customers", "dim_products")}
    tables["fct_orders"] = fact = spark.read.parquet(path).select(*star.FCT_COLUMNS)
    customers = tables["dim_customers"]
    tables["agg_daily_revenue"] = store(spark, star.agg_daily_revenue(fact, customers, md5_keys(models.customer_salts)), wh, "agg_daily_revenue")
    tables["rpt_customer_lifetime_value"] = store(spark, star.rpt_customer_lifetime_value(fact, customers, models.as_of), wh, "rpt_customer_lifetime_value")
    results = run_checks(tables, [c for name in TABLES for c in checks_for(name)]).withColumn("checked_at", F.current_timestamp())
    results.coalesce(1).write.mode("append").parquet(wh.path("run_results"))
    latest = spark.read.parquet(wh.path("run_results"))
    report_checks(latest.where(F.col("checked_at") == latest.agg(F.max("checked_at")).first()[0]), "nightly run")
    return tables
