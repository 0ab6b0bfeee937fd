"""Incremental fact loads: grouping, restart, replays and moved keys."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import pytest

from tallyspark.operators import quality, star
from tallyspark.plans import build, incremental, jobs, nightly
from tallyspark.plans.models import ShopModels
from tallyspark.sinks import incremental as merges
from tallyspark.sinks import journal
from tallyspark.sinks.workspace import run_directory
from tests.oracle import assert_matches
from tests.sample_shop import SAMPLE_AS_OF, sample_folder, sample_sources


def change(cid, batch, order, created, status="pending", updated=None, customer="cus_001"):
    return (cid, batch, "2025-03-01 00:00:00", order, customer, "pro_001", status, 1000, None, "paid", created, updated)


# Made-up change extracts on top of the sample shop (its latest order is 2025-01-22 08:00).
CHANGES = [
    change(1, 1, "ord_013", "2025-01-25 10:00:00"),  # new order: loads
    change(2, 1, "ord_004", "2025-01-10 08:00:00", "delivered", "2025-01-26 09:00:00"),  # later version of an old order
    change(3, 2, "ord_014", "2025-01-23 09:00:00"),  # late new order behind the mark
    change(4, 2, "ord_013", "2025-01-25 10:00:00", "cancelled", "2025-01-27 10:00:00"),  # version at the mark
    change(1, 1, "ord_013", "2025-01-25 10:00:00"),  # redelivered record
    change(30, 3, "ord_015", "2025-02-01 10:00:00", "pending"),
    change(31, 3, "ord_015", "2025-02-01 10:00:00", "confirmed"),  # greater change id wins in its batch
    change(32, 3, "ord_016", "2025-02-03 10:00:00"),
    change(40, 4, "ord_016", "2025-02-05 10:00:00", "confirmed"),  # moved to a later day
]


def models_with_changes(spark):
    return ShopModels(spark, sample_sources(spark, changes=CHANGES, prefix="inc"), SAMPLE_AS_OF)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def load(spark, m, path, cursor=incremental.CREATED_AT, per_merge=None, batches=None):
    ch = m.raw_order_changes if batches is None else m.raw_order_changes.where(F.col("batch_id").isin(batches))
    return incremental.load_fact_incrementally(spark, m, ch, path, cursor=cursor, batches_per_merge=per_merge)


def test_created_at_mark(spark):
    m = models_with_changes(spark)
    out = load(spark, m, run_directory(spark, "t-inc") + "/fct")
    by_order = {}
    for r in out.collect():
        by_order.setdefault(r.order_nk, []).append(r)
    assert [r.status for r in by_order["ord_013"]] == ["pending"]  # the cancelled version sat at the mark
    assert [r.status for r in by_order["ord_004"]] == ["shipped"]  # later versions of older orders never load
    assert "ord_014" not in by_order  # late rows never load
    assert [r.status for r in by_order["ord_015"]] == ["confirmed"]
    assert [str(r.order_date) for r in by_order["ord_016"]] == ["2025-02-05"]
    assert len(out.collect()) == 12 + 3


def test_grouping_restart_and_replay_agree(spark):
    m = models_with_changes(spark)
    one_by_one = rows(load(spark, m, run_directory(spark, "t-inc") + "/fct", per_merge=1))
    at_once = rows(load(spark, m, run_directory(spark, "t-inc") + "/fct"))
    assert one_by_one == at_once
    path = run_directory(spark, "t-inc") + "/fct"
    load(spark, m, path, batches=[1, 2])  # a run that stopped after two batches
    resumed = rows(load(spark, m, path))
    assert resumed == at_once
    assert rows(load(spark, m, path)) == at_once  # nothing pending: unchanged


def test_moved_key_leaves_no_empty_partition(spark):
    m = models_with_changes(spark)
    path = run_directory(spark, "t-inc") + "/fct"
    load(spark, m, path, per_merge=1)
    local = path.replace("file:", "")
    days = sorted(d for d in os.listdir(local) if d.startswith("order_date="))
    assert "order_date=2025-02-03" not in days
    assert "order_date=2025-02-05" in days


def test_update_cursor_loads_status_changes(spark):
    m = models_with_changes(spark)
    out = {r.order_nk: r for r in load(spark, m, run_directory(spark, "t-inc") + "/fct", cursor=incremental.UPDATE_CURSOR).collect()}
    assert out["ord_004"].status == "delivered"
    assert out["ord_013"].status == "cancelled"
    assert "ord_014" not in out


def test_late_rows_report(spark):
    m = models_with_changes(spark)
    late = incremental.skipped_change_rows(m.stg_orders, m.raw_order_changes)
    got = sorted((r.change_id, str(r.mark)) for r in late.collect())
    assert [c for c, _ in got] == [2, 3, 4]


class Stopped(Exception):
    """Stands for a job that is stopped."""


def stop_at(monkeypatch, module, name, call=1):
    """Lets the given call of a function end the job, as a stop would."""
    real, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:  # the call itself no longer runs
            raise Stopped(name)
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, stopping)


def swap_one_day_only(monkeypatch):
    """Ends the job after it has replaced one of several days."""
    real = journal.layout

    def one_day(df, part, **kwargs):
        first = df.agg(F.min(part)).first()[0]
        arranged, col = real(df.where(F.col(part) == first), part, **kwargs)
        spark, path = df.sparkSession, df.inputFiles()[0].split("/_staged/")
        target = f"{path[0]}/{path[1].split('/')[0]}"
        arranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(target)
        raise Stopped(spark.sparkContext.appName)

    monkeypatch.setattr(journal, "layout", one_day)


@pytest.fixture(scope="module")
def clean_loads(spark):
    """The fact after undisturbed loads, by cursor."""
    m = models_with_changes(spark)
    return {c: rows(load(spark, m, run_directory(spark, "t-inc") + "/fct", c)) for c in (incremental.CREATED_AT, incremental.UPDATE_CURSOR)}


@pytest.mark.parametrize(
    "stop,cursor",
    [*((s, incremental.CREATED_AT) for s in ("create", "stage", "journal", "one day", "drop", "log")), ("one day", incremental.UPDATE_CURSOR)],
)
def test_stopped_load_is_completed_by_the_next(spark, monkeypatch, clean_loads, cursor, stop):
    m, clean = models_with_changes(spark), clean_loads[cursor]
    path = run_directory(spark, "t-inc") + "/fct"
    with monkeypatch.context() as patch:
        if stop == "create":
            stop_at(patch, incremental, "high_water_mark")
        else:
            load(spark, m, path, cursor, batches=[1])
            if stop == "one day":
                swap_one_day_only(patch)
            elif stop == "log":
                stop_at(patch, journal.Journal, "finish")
            else:
                module, name = {"stage": (merges, "stage_rows"), "journal": (journal.Journal, "start"), "drop": (journal, "drop_partitions")}[stop]
                stop_at(patch, module, name)
        per_merge = 1 if stop == "drop" else None  # an order moves between days only when batches are merged one by one
        with pytest.raises(Stopped):
            load(spark, m, path, cursor, per_merge)
    assert rows(load(spark, m, path, cursor)) == clean
    assert spark.read.parquet(journal.Journal(spark, path).staged).count() == 0 if stop != "create" else True


def test_full_refresh_mends_what_the_mark_skipped(spark, monkeypatch):
    m = models_with_changes(spark)
    path = run_directory(spark, "t-refresh") + "/fct"
    load(spark, m, path, batches=[1, 2])
    with monkeypatch.context() as patch:
        stop_at(patch, incremental, "write_table")
        with pytest.raises(Stopped):
            incremental.refresh_fact(spark, m, m.raw_order_changes, path)
    by_load = rows(load(spark, m, path))  # the next load completes the refresh
    refreshed = incremental.refresh_fact(spark, m, m.raw_order_changes, path)
    found = {r.order_nk: r.status for r in refreshed.collect()}
    assert rows(refreshed) == by_load == rows(incremental.refresh_fact(spark, m, m.raw_order_changes, path))
    assert (found["ord_004"], found["ord_013"], found["ord_014"], len(found)) == ("delivered", "cancelled", "pending", 16)
    assert rows(load(spark, m, path)) == by_load  # all batches count as applied


def test_full_refresh_leaves_no_old_row_or_day(spark):
    m = models_with_changes(spark)
    path = run_directory(spark, "t-refresh") + "/fct"
    load(spark, m, path)
    fewer = m.with_orders(m.stg_orders.where("order_nk_id > 'ord_006'"))
    found = incremental.refresh_fact(spark, fewer, m.raw_order_changes.where("false"), path)
    assert {r.order_nk for r in found.collect()} == {f"ord_{i:03}" for i in range(7, 13)}
    assert len([d for d in os.listdir(path.replace("file:", "")) if d.startswith("order_date=")]) == 6


def test_full_refresh_and_nightly_run_match_sql(spark, tmp_path):
    folder = sample_folder(spark, tmp_path, CHANGES)
    assert_matches(jobs.full_refresh_fct_orders(spark, folder), folder, incremental.FULL_REFRESH_FCT_ORDERS_SQL)
    assert_matches(jobs.nightly_warehouse_run(spark, folder), folder, incremental.NIGHTLY_DAILY_REVENUE_SQL)


def test_nightly_runs_share_one_warehouse(spark, monkeypatch):
    m = models_with_changes(spark)
    changes = lambda *b: m.raw_order_changes.where(F.col("batch_id").isin(*b)) if b else m.raw_order_changes.where("false")
    stored = lambda wh: {n: rows(spark.read.parquet(wh.path(n))) for n in nightly.TABLES}
    clean, wh = (build.Warehouse(run_directory(spark, "t-nightly")) for _ in range(2))
    for batches in ([], [1, 2, 3, 4]):
        nightly.nightly_run(spark, m, changes(*batches), clean)
    nightly.nightly_run(spark, m, changes(), wh)
    with monkeypatch.context() as patch:
        swap_one_day_only(patch)
        with pytest.raises(Stopped):
            nightly.nightly_run(spark, m, changes(1, 2, 3), wh)
    with monkeypatch.context() as patch:
        stop_at(patch, nightly, "store", 3)
        with pytest.raises(Stopped):
            nightly.nightly_run(spark, m, changes(1, 2, 3), wh)
    nightly.nightly_run(spark, m, changes(1, 2, 3, 4), wh)
    assert stored(wh) == stored(clean)
    nightly.nightly_run(spark, m, changes(1, 2, 3, 4), wh)  # nothing new
    assert stored(wh) == stored(clean)
    kept = spark.read.parquet(wh.path("run_results"))
    assert kept.select("checked_at").distinct().count() == 3 and {r.model for r in kept.select("model").distinct().collect()} == set(nightly.TABLES)


def test_places_of_keys(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "k string, day int")
    batch = spark.createDataFrame([("a",), ("a",), ("c",), ("new",)], "k string")
    assert sorted(r.place for r in merges.places_of_keys(target, batch, "k", "day").collect()) == [1, 2, 4]


def test_staged_partitions_are_not_shuffled_again(spark, monkeypatch):
    m, real, plans = models_with_changes(spark), journal.layout, []

    def noted(*args, **kwargs):
        arranged = real(*args, **kwargs)
        plans.append(arranged[0]._jdf.queryExecution().optimizedPlan().toString())
        return arranged

    monkeypatch.setattr(journal, "layout", noted)
    assert len(rows(load(spark, m, run_directory(spark, "t-inc") + "/fct"))) == 12 + 3
    assert len(plans) == 1 and "Repartition" not in plans[0] and "Rebalance" not in plans[0]


def test_nightly_run_checks_the_fact_once(spark, monkeypatch):
    m, wh = models_with_changes(spark), build.Warehouse(run_directory(spark, "t-nightly"))
    checked = []
    monkeypatch.setattr(incremental, "check_fact", lambda *_: checked.append("in the load"))
    for last in (0, 4):
        nightly.nightly_run(spark, m, m.raw_order_changes.where(F.col("batch_id") <= last), wh)
    results = spark.read.parquet(wh.path("run_results")).where("model = 'fct_orders'")
    assert not checked and results.count() == 2 * len(quality.checks_for("fct_orders"))


def test_full_refresh_looks_up_the_ids_of_all_orders_once(spark, monkeypatch, tmp_path):
    # made-up changes: new orders of a customer that the shop does not know, and of none
    folder = sample_folder(spark, tmp_path, [*CHANGES, change(50, 5, "ord_020", "2025-02-07 10:00:00", customer="cus_new"), change(51, 5, "ord_021", "2025-02-07 11:00:00", customer=None)])
    real, lookups = star.unmatched_ids, []
    monkeypatch.setattr(star, "unmatched_ids", lambda *args: lookups.append(1) or real(*args))
    assert_matches(jobs.full_refresh_fct_orders(spark, folder), folder, incremental.FULL_REFRESH_FCT_ORDERS_SQL)
    assert len(lookups) == 1


def test_mark_is_noted_while_the_fact_is_written(spark, monkeypatch):
    m, real, read = models_with_changes(spark), merges.high_water_mark, []

    def noted(target, *args):
        read.append(isinstance(target, DataFrame))
        return real(target, *args)

    for module in (incremental, merges):
        monkeypatch.setattr(module, "high_water_mark", noted)
    path = run_directory(spark, "t-mark") + "/fct"
    fact = load(spark, m, path)
    assert read == [False, False]  # once for the snapshot, once for the merge
    assert journal.Journal(spark, path).mark == real(fact, "created_at")
    path = run_directory(spark, "t-mark") + "/fct"
    with pytest.raises(AnalysisException):  # a fact without rows is written again by the next run
        load(spark, m.with_orders(m.stg_orders.where("false")), path, batches=[])
    assert journal.Journal(spark, path).open.kind == journal.CREATE
