"""Stored builds: the project summary, the quality suite and in-place backfills."""

from __future__ import annotations

import os
from datetime import date

from tallyspark.operators import marts
from tallyspark.plans import build, jobs
from tallyspark.sinks.workspace import run_directory
from tests.oracle import assert_matches


def test_quality_suite_and_summary_match_sql(spark, sf001):
    assert_matches(jobs.run_quality_suite(spark, sf001), sf001, build.QUALITY_SUITE_SQL)
    assert_matches(jobs.build_all_models(spark, sf001), sf001, build.PROJECT_SUMMARY_SQL)


def _mtimes(path: str) -> dict:
    root = path.replace("file:", "")
    return {
        d: max(os.path.getmtime(os.path.join(root, d, f)) for f in os.listdir(os.path.join(root, d)))
        for d in os.listdir(root)
        if d.startswith("date_day=")
    }


def test_backfill_replaces_only_its_days_and_equals_a_full_build(spark, sf001):
    m = jobs.shop_models(spark, sf001)
    wh = build.Warehouse(run_directory(spark, "t-backfill"))
    build.build_mart_daily_revenue(spark, m, wh)
    path = wh.path("mart_daily_revenue")
    before = _mtimes(path)
    for _ in range(2):  # a second run gives the same table
        build.backfill_daily_revenue(spark, m, path, date(2024, 3, 1), date(2024, 3, 31))
    after = _mtimes(path)
    outside = [d for d in before if not d.startswith("date_day=2024-03-")]
    assert outside and all(before[d] == after[d] for d in outside)
    assert any(before[d] != after[d] for d in before if d.startswith("date_day=2024-03-"))
    stored = spark.read.parquet(path).select(
        "date_day", "channel", "country", "order_count", "total_revenue_usd", "avg_order_value_usd"
    )
    assert_matches(stored, sf001, marts.MART_DAILY_REVENUE_SQL)
