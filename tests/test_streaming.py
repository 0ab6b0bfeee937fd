"""Streaming order state: resuming from the checkpoint and the lateness bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import history
from tallyspark.plans import incremental, jobs
from tallyspark.sinks.workspace import run_directory
from tallyspark.sources.changes import ingest_change_batches
from tallyspark.sinks import journal
from tallyspark.streaming import order_state
from tallyspark.streaming.order_state import OrderStateStream
from tests.oracle import assert_matches
from tests.sample_shop import sample_folder
from tests.test_incremental import CHANGES, stop_at


def test_resume_after_stop_equals_one_pass(spark, sf001):
    m = jobs.shop_models(spark, sf001)
    root = run_directory(spark, "t-stream")
    raw = f"{root}/raw/order_changes"
    stream = OrderStateStream(
        spark,
        m,
        changes_path=raw,
        state_path=f"{root}/state",
        checkpoint_path=f"{root}/_ckpt",
        revenue_path=f"{root}/revenue",
        files_per_trigger=25,
    )
    changes = m.raw_order_changes
    ingest_change_batches(spark, changes.where(F.col("batch_id") <= 40), raw)
    stream.run()  # stops once the first forty extracts are processed
    ingest_change_batches(spark, changes, raw)  # the rest arrive; committed batches are skipped
    stream.run()  # resumes from the checkpoint
    assert_matches(stream.state(), sf001, history.CURRENT_ORDER_STATE_SQL)
    assert_matches(stream.revenue(), sf001, history.CURRENT_STATE_DAILY_REVENUE_SQL)
    before = stream.state().collect()
    stream.run()  # nothing new: unchanged
    assert sorted(map(tuple, stream.state().collect())) == sorted(map(tuple, before))


def test_lateness_bound_reports_what_it_drops(spark, sf001):
    m = jobs.shop_models(spark, sf001)
    root = run_directory(spark, "t-late")
    raw = f"{root}/raw/order_changes"
    ingest_change_batches(spark, m.raw_order_changes, raw)
    bound = 2 * 86_400_000_000
    s = OrderStateStream(
        spark, m, raw, f"{root}/state", f"{root}/_ckpt", f"{root}/revenue", f"{root}/late", lateness_micros=bound
    )
    s.run()
    late = spark.read.parquet(f"{root}/late")
    assert late.count() > 0
    assert late.where(F.col("change_time") >= F.col("watermark")).count() == 0
    # the state equals the current versions of the snapshot plus the on-time change rows only
    on_time = incremental.staged_changes(m.raw_order_changes).join(late.select("change_id"), "change_id", "left_anti")
    expected = history.current_order_state(m.stg_orders, on_time)
    got = s.state()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("stop", ["initial revenue", "before the merge", "after the state", "in the days"])
def test_stopped_stream_goes_on_without_loss(spark, monkeypatch, tmp_path, stop):
    folder = sample_folder(spark, tmp_path, CHANGES)
    m, root = jobs.shop_models(spark, folder), run_directory(spark, "t-stop")
    ingest_change_batches(spark, m.raw_order_changes, f"{root}/raw")
    stream = OrderStateStream(spark, m, f"{root}/raw", f"{root}/state", f"{root}/_ckpt", f"{root}/revenue")
    with monkeypatch.context() as patch:
        if stop == "initial revenue":
            stop_at(patch, order_state, "write_table")
        elif stop == "before the merge":
            stop_at(patch, order_state, "stage_rows")
        elif stop == "after the state":
            stop_at(patch, OrderStateStream, "_revenue_of")
        else:
            stop_at(patch, journal, "layout", 2)
        with pytest.raises(Exception, match="initial|stage_rows|_revenue_of|layout|write_table"):
            stream.run()
    stream.run()
    assert_matches(stream.state(), folder, history.CURRENT_ORDER_STATE_SQL)
    assert_matches(stream.revenue(), folder, history.CURRENT_STATE_DAILY_REVENUE_SQL)


def test_versions_of_an_order_are_shuffled_once(spark, tmp_path):
    m = jobs.shop_models(spark, sample_folder(spark, tmp_path, CHANGES))
    versions = history.versions(m.stg_orders, incremental.staged_changes(m.raw_order_changes))
    current = OrderStateStream(spark, m, "", "", "")._current(versions)
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = history.latest_versions(versions).select("order_nk_id", "order_status")
    assert sorted(current.select("order_nk_id", "order_status").collect()) == sorted(expected.collect())
