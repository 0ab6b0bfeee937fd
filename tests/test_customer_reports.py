"""Backlog, settling revenue, customer growth, baskets and the change feed's quality gate, against reference SQL and by law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import baskets, growth, lifecycle
from tallyspark.plans import jobs, quarantine
from tallyspark.sinks import journal
from tallyspark.sinks.workspace import run_directory
from tests.conftest import data_root
from tests.oracle import assert_matches
from tests.test_incremental import Stopped, stop_at

REPORTS = {
    jobs.open_orders_daily: lifecycle.OPEN_ORDERS_DAILY_SQL,
    jobs.revenue_settling_report: lifecycle.REVENUE_SETTLING_REPORT_SQL,
    jobs.acquisition_channel_value: growth.ACQUISITION_CHANNEL_VALUE_SQL,
    jobs.monthly_revenue_bridge: growth.MONTHLY_REVENUE_BRIDGE_SQL,
    jobs.products_bought_together: baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    jobs.quarantine_order_changes: quarantine.QUARANTINED_CHANGES_SQL,
}


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_report_matches_sql_on_odd_rows(spark, job):
    folder = f"{data_root()}/odd"
    assert_matches(job(spark, folder), folder, REPORTS[job])


def test_large_baskets_are_cut_into_blocks(spark, sf001, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 3)
    assert_matches(jobs.products_bought_together(spark, sf001), sf001, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_every_change_record_is_judged_once(spark, sf001, monkeypatch):
    m, path = jobs.shop_models(spark, sf001), f"{run_directory(spark, 't-gate')}/judged"
    judge = lambda changes: quarantine.quarantine_changes(spark, changes, m.stg_customers, m.stg_products, path)
    with monkeypatch.context() as patch:
        stop_at(patch, journal.Journal, "finish")  # the rows are written, but the run is not noted as complete
        with pytest.raises(Stopped):
            judge(m.raw_order_changes.where("batch_id <= 40"))
    judge(m.raw_order_changes.where("batch_id <= 40"))
    for _ in range(2):
        rows = judge(m.raw_order_changes)
        assert rows.count() == rows.select("change_id").distinct().count() == m.raw_order_changes.select("change_id").distinct().count()
    accepted = rows.where(F.col("verdict") == quarantine.ACCEPTED).select(m.raw_order_changes.columns)
    assert accepted.count() and accepted.exceptAll(m.raw_order_changes).count() == 0
