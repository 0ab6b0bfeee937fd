"""The added analyses against brute-force computations in Python."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from datetime import timezone
from decimal import Decimal

from tallyspark.operators import history, metrics, models
from tallyspark.plans import incremental, jobs
from tests.test_identity_and_approx import brute_identities


def _none_low(v):
    return (v is not None, v or "")


def test_status_transitions(spark, sf001):
    m = jobs.shop_models(spark, sf001)
    h = history.status_history(m.stg_orders, incremental.staged_changes(m.raw_order_changes))
    per_order = defaultdict(dict)
    for r in h.collect():
        cur = per_order[r.order_nk_id].get(r.valid_from, "__unset__")
        if cur == "__unset__" or _none_low(r.order_status) > _none_low(cur):
            per_order[r.order_nk_id][r.valid_from] = r.order_status
    expected = Counter()
    for versions in per_order.values():
        times = sorted(versions)
        for a, b in zip(times, times[1:]):
            if versions[a] != versions[b]:
                t = b.astimezone(timezone.utc)
                expected[(t.date().replace(day=1), versions[a], versions[b])] += 1
    got = {(r.month, r.from_status, r.to_status): r.transitions for r in history.status_transitions(h).collect()}
    assert got == dict(expected)


def test_revenue_by_identity(spark, sf001):
    m = jobs.shop_models(spark, sf001)
    ids = brute_identities([(r.customer_nk_id, r.email_address) for r in m.stg_customers.collect()])
    orders = defaultdict(set)
    spend = defaultdict(Decimal)
    for r in m.int_orders_prep.collect():
        if r.customer_nk_id is None:
            continue
        ids.setdefault(r.customer_nk_id, (r.customer_nk_id, 1))  # without an address: an identity of its own
        ident = ids[r.customer_nk_id][0]
        if r.order_status is not None and r.order_status != "cancelled":
            orders[ident].add(r.order_nk_id)
        if r.revenue_usd is not None:
            spend[ident] += r.revenue_usd
    got = {r.identity_id: r for r in jobs.revenue_by_identity(spark, sf001).collect()}
    idents = {v[0] for k, v in ids.items()}
    with_orders = {ids[r.customer_nk_id][0] for r in m.int_orders_prep.collect() if r.customer_nk_id in ids}
    assert set(got) == with_orders and with_orders <= idents
    for ident, r in got.items():
        assert r.total_orders == len(orders[ident]) and r.total_spend_usd == spend[ident]


def test_dollar_text_rounds_once(spark):
    rows = spark.createDataFrame([(1.004996,), (1.005,), (-3.0,), (1234.5,), (None,)], "usd double")
    assert [r[0] for r in rows.select(metrics.usd_text(rows["usd"])).collect()] == ["$1.00", "$1.01", "-$3.00", "$1,234.50", None]


def test_ingested_changes_keep_their_types(spark, sf001):
    declared = spark.read.parquet(f"{sf001}/order_changes.parquet")
    assert dict(jobs.ingest_order_change_batches(spark, sf001).dtypes) == dict(declared.dtypes)


def test_forecast_counts_idle_days_and_orders_without_channel(spark):
    days = [(datetime.date(2025, 6, d), None, 70.0) for d in (2, 9, 16, 23)]  # made up: one sale a week
    mart = spark.createDataFrame(days, "date_day date, channel string, total_revenue_usd double")
    found = models.forecast_daily_revenue(mart, datetime.datetime(2025, 6, 30, tzinfo=datetime.timezone.utc)).collect()
    assert {r.channel for r in found} == {None} and len(found) == 31
    assert sum(r.forecast_revenue_usd for r in found) / 31 < 20
