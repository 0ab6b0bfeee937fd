"""Models on the hand-written sample shop against hand-derived values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyspark.operators import metrics, views
from tallyspark.operators.quality import DECLARED_CHECKS, run_checks
from tallyspark.plans.models import ShopModels
from tests.sample_shop import SAMPLE_AS_OF, sample_sources


@pytest.fixture(scope="module")
def models(spark):
    return ShopModels(spark, sample_sources(spark), SAMPLE_AS_OF)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_surrogate_key(models):
    row = models.int_customers_prep.where("customer_nk_id = 'cus_001'").first()
    assert row.customer_sk_id == "9793daf2602de844bfc5d44cb2af8dc6"


def test_revenue_lineages(models):
    prep = by(models.int_orders_prep.collect(), "order_nk_id")
    net = by(models.int_orders_net.collect(), "order_id")
    assert prep["ord_003"].revenue_usd == Decimal("0.00") and net["ord_003"].amount_usd == Decimal("43.00")
    assert prep["ord_007"].revenue_usd == Decimal("119.99") == net["ord_007"].amount_usd
    assert prep["ord_005"].revenue_usd == Decimal("80.00")


def test_mart_daily_revenue(models):
    rows = models.mart_daily_revenue.collect()
    assert len(rows) == 10
    d = by(rows, "date_day")
    assert d[date(2025, 1, 10)].order_count == 0 and d[date(2025, 1, 10)].avg_order_value_usd is None
    assert d[date(2025, 1, 10)].total_revenue_usd == Decimal("29.99")
    assert d[date(2025, 1, 15)].order_count == 1 and d[date(2025, 1, 15)].avg_order_value_usd == pytest.approx(119.99)
    assert date(2025, 1, 7) not in d and date(2025, 1, 19) not in d
    assert sum(r.total_revenue_usd for r in rows) == Decimal("656.93")
    assert sum(r.order_count for r in rows) == 7


def test_agg_daily_revenue(models):
    rows = models.agg_daily_revenue.collect()
    assert len(rows) == 10
    assert all(r.order_count == 1 and r.avg_order_value_usd == pytest.approx(float(r.total_revenue_usd)) for r in rows)


EXPECTED_CLV = {
    # customer: (orders, spend, average, days since, active by timestamp, active by day)
    "cus_001": (1, "84.99", 84.99, 90, False, True),
    "cus_002": (2, "149.98", 74.99, 95, False, False),
    "cus_003": (2, "74.99", 37.495, 92, False, False),
    "cus_004": (2, "99.99", 49.995, 88, True, True),
    "cus_005": (2, "161.99", 80.995, 87, True, True),
    "cus_006": (1, "84.99", 84.99, 89, True, True),
}


def test_lifetime_value_both_lineages(models):
    a = by(models.mart_customer_lifetime_value.collect(), "customer_id")
    b = by(models.rpt_customer_lifetime_value.collect(), "customer_id")
    prep = by(models.int_customers_prep.collect(), "customer_nk_id")
    for cid, (n, spend, avg, days, by_time, by_day) in EXPECTED_CLV.items():
        for r in (a[cid], b[cid]):
            assert (r.total_orders, r.total_spend_usd, r.days_since_last_order) == (n, Decimal(spend), days)
            assert r.avg_order_value_usd == pytest.approx(avg)
        assert prep[cid].is_active_customer is by_time
        assert b[cid].is_active is by_day


def test_metric_totals(models):
    m7 = metrics.query(views.daily_revenue_explore(models.mart_daily_revenue), [], ["total_revenue_usd", "order_count", "avg_order_value_usd"]).first()
    assert (m7.total_revenue_usd, m7.order_count) == (Decimal("656.93"), 7)
    assert m7.avg_order_value_usd == pytest.approx(80.707142857)
    m8 = metrics.query(views.customer_lifetime_value_explore(models.mart_customer_lifetime_value), [], ["total_spend_usd", "total_orders", "avg_order_value_usd"]).first()
    assert (m8.total_spend_usd, m8.total_orders) == (Decimal("656.93"), 10) and m8.avg_order_value_usd == pytest.approx(68.909166667)
    m9 = metrics.query(views.daily_revenue_view(models.agg_daily_revenue), [], ["total_revenue_usd", "total_order_count", "avg_order_value_usd"]).first()
    assert (m9.total_revenue_usd, m9.total_order_count) == (Decimal("656.93"), 10) and m9.avg_order_value_usd == pytest.approx(65.693)
    m11 = metrics.query(views.orders_view(models.fct_orders), [], ["total_amount_usd", "order_count"]).first()
    assert (m11.total_amount_usd, m11.order_count) == (Decimal("729.92"), 12)


def test_weekly_explore(models):
    v = views.daily_revenue_explore(models.mart_daily_revenue)
    rows = by(metrics.query(v, ["date_day_week"], ["total_revenue_usd", "order_count", "avg_order_value_usd"]).collect(), "date_day_week")
    expected = {
        date(2024, 12, 30): ("214.98", 2, 107.49),
        date(2025, 1, 6): ("109.99", 1, 80.00),
        date(2025, 1, 13): ("184.98", 2, 82.495),
        date(2025, 1, 20): ("146.98", 2, 52.49),
    }
    assert set(rows) == set(expected)
    for k, (rev, n, avg) in expected.items():
        assert rows[k].total_revenue_usd == Decimal(rev) and rows[k].order_count == n
        assert rows[k].avg_order_value_usd == pytest.approx(avg)


def test_declared_checks(models):
    m = models
    tables = {name: m.model(name) for name in ShopModels.ALL}
    rows = run_checks(tables, DECLARED_CHECKS).collect()
    assert len(rows) == 46
    failed = [(r.model, r.check, r.target, r.failures) for r in rows if not r.passed]
    assert failed == [("mart_daily_revenue", "expression_is_true", "order_count > 0", 3)]


def test_format_report(models):
    v = views.daily_revenue_explore(models.mart_daily_revenue)
    out = metrics.format_report(metrics.query(v, [], ["total_revenue_usd"]), v).first()
    assert out["Total Revenue (USD)"] == "$656.93"
    one = models.spark.createDataFrame([(Decimal("-1234.5"),)], "total_revenue_usd decimal(28,2)")
    assert metrics.format_report(one, v).first()[0] == "-$1,234.50"


def test_nulls_are_counted_where_a_column_is_grouped_anyway(spark, tmp_path):
    from tallyspark.operators.quality import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE, Check

    rows = [("a", "p", "x"), ("a", None, "x"), (None, None, None), (None, "q", "y"), ("b", "q", "x")]
    spark.createDataFrame(rows, "a_sk_id string, b string, c string").write.parquet(f"{tmp_path}/child")
    child, parent = spark.read.parquet(f"{tmp_path}/child"), spark.createDataFrame([("p",), (None,)], "id string")
    checks = [Check("child", NOT_NULL, c) for c in ("a_sk_id", "b")]
    checks += [Check("child", UNIQUE, "a_sk_id"), Check("child", UNIQUE, "b"), Check("child", RELATIONSHIPS, "b", parent="parent", parent_field="id")]

    def failures(table, some):
        return sorted((r.check, r.target, r.failures, r.passed) for r in run_checks({"child": table, "parent": parent}, some).collect())

    expected = [(NOT_NULL, "a_sk_id", 2, False), (NOT_NULL, "b", 2, False), (RELATIONSHIPS, "b", 2, False), (UNIQUE, "a_sk_id", 1, False), (UNIQUE, "b", 1, False)]
    assert failures(child, checks) == expected
    assert failures(child.where("false"), checks) == [(check, target, 0, True) for check, target, *_ in expected]
    plan = run_checks({"child": child, "parent": parent}, checks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3  # one scan for each check that groups rows, none for the NULLs
    others = [Check("child", NOT_NULL, "c"), Check("child", ACCEPTED_VALUES, "c", ("x",))]
    assert failures(child, checks + others) == sorted(expected + [(ACCEPTED_VALUES, "c", 1, False), (NOT_NULL, "c", 1, False)])
