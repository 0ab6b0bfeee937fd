"""Salted joins equal plain left joins, hot keys included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.joins import key_salts, md5_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    # made-up rows: key "a" holds most rows, "b" is repeated on the right, NULL and unmatched keys occur
    left = spark.createDataFrame(
        [(i, "a") for i in range(300)] + [(1000, "b"), (1001, "c"), (1002, None), (1003, "a"), (1003, "a")],
        "id int, k string",
    )
    right = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    assert key_salts(left, "k") == {"a": 16}  # 99% of the rows; the session has 8 join partitions
    plain = sorted(map(tuple, left.join(right, "k", "left").select("id", "k", "v").collect()))
    salted = sorted(map(tuple, salted_join(left, right, "k", "k", {"a": 7, "b": 2}).select("id", "k", "v").collect()))
    assert salted == plain
    r2 = right.withColumnRenamed("k", "rk")
    plain2 = sorted(map(tuple, left.join(r2, left.k == r2.rk, "left").select("id", "k", "rk", "v").collect()))
    salted2 = sorted(map(tuple, salted_join(left, r2, "k", "rk", {"a": 5}).select("id", "k", "rk", "v").collect()))
    assert salted2 == plain2
    for how in ("left_semi", "left_anti"):
        found = salted_join(left, r2, "k", "rk", {"a": 5}, how, ["id"])
        assert sorted(map(str, found.collect())) == sorted(map(str, left.join(r2, left.k == r2.rk, how).collect()))


@pytest.mark.parametrize("key", ["big", None])
def test_no_join_task_holds_all_rows_of_a_large_or_missing_key(spark, key):
    left = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.lit(key)).otherwise(F.col("id").cast("string")).alias("k"))
    right = spark.createDataFrame([("big", 1), ("7", 2)], "k string, v int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = salted_join(left, right, "k", "k", key_salts(left, "k"), spread_by=["id"])
        tasks = joined.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count("*").alias("n")).collect()
        assert sum(r.n for r in tasks) == 4000 and max(r.n for r in tasks) < 1200
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_md5_keys_match_surrogate_keys(spark):
    from tallyspark.functions.keys import surrogate_key

    df = spark.createDataFrame([("cus_001",), ("é-ü",)], "k string")
    assert [r[0] for r in df.select(surrogate_key(F.col("k"))).collect()] == list(md5_keys({"cus_001": 2, "é-ü": 4}))


def test_models_with_salted_joins_match_reference_sql(spark, sf001):
    from tallyspark.operators import marts, star
    from tallyspark.plans import jobs
    from tests.oracle import assert_matches

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = jobs.shop_models(spark, sf001)
        assert m.customer_salts
        assert_matches(m.mart_daily_revenue, sf001, marts.MART_DAILY_REVENUE_SQL)
        assert_matches(m.mart_customer_lifetime_value, sf001, marts.MART_CUSTOMER_LIFETIME_VALUE_SQL)
        assert_matches(m.fct_orders, sf001, star.FCT_ORDERS_SQL)
        assert_matches(m.agg_daily_revenue, sf001, star.AGG_DAILY_REVENUE_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_order_joins_do_not_shuffle_surrogate_keys(spark):
    from datetime import datetime, timezone

    from tallyspark.operators import marts, star

    orders = spark.createDataFrame(
        [("o1", "c1", "p1"), ("o2", "c2", None), ("o3", None, "p1"), ("o4", "c9", "p9")], "order_nk_id string, customer_nk_id string, product_nk_id string"
    ).selectExpr("*", "'delivered' AS order_status", "'paid' AS acquisition_channel", "CAST(100 AS decimal(18,0)) AS amount_cents",
                 "CAST(0 AS decimal(18,0)) AS discount_cents", "timestamp_micros(0) AS created_at", "timestamp_micros(0) AS updated_at")
    customers = spark.createDataFrame([("c1", "DE"), ("c1", "FR"), ("c2", "NL"), ("_dbt_utils_surrogate_key_null_", "XX")], "customer_nk_id string, country_code string")
    customers = customers.selectExpr("*", "'pro' AS subscription_plan", "'x' AS email_address", "timestamp_micros(0) AS created_at")
    products = spark.createDataFrame([("p1", "food")], "product_nk_id string, product_category string").selectExpr(
        "*", "'x' AS product_name", "CAST(1 AS decimal(18,0)) AS unit_price_cents", "true AS is_active"
    )
    now = datetime(2025, 7, 1, tzinfo=timezone.utc)
    enriched = marts.int_orders_enriched(marts.int_orders_prep(orders), customers, products)
    fact = star.fct_orders(star.int_orders_net(orders), star.dim_customers(customers, now), star.dim_products(products, now))
    for found in (enriched, fact):
        above, below = found._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
        assert "md5" in above and "md5" not in below
    # equal surrogate keys meet, so an order without a customer finds one whose id is the text hashed for NULL
    assert sorted((r.order_nk_id, r.country_code, r.product_category) for r in enriched.collect() if r.order_nk_id != "o4") == [
        ("o1", "DE", "food"), ("o1", "FR", "food"), ("o2", "NL", None), ("o3", "XX", "food")
    ]
    assert {(r.order_nk, r.customer_sk_id is None, r.product_sk_id is None) for r in fact.collect()} == {
        ("o1", False, False), ("o2", False, True), ("o3", True, False), ("o4", True, True)
    }


def test_star_reports_do_not_count_large_keys_again(spark, monkeypatch):
    from tallyspark.operators import analysis, metrics

    def count(*_):
        raise AssertionError("computes the fact once more")

    monkeypatch.setattr(analysis, "key_salts", count)
    monkeypatch.setattr(metrics, "key_salts", count)
    fact = spark.sql("SELECT 'c' AS customer_sk_id, 'p' AS product_sk_id, 2.5 AS amount_usd, 'shipped' AS status, DATE '2025-01-02' AS order_date")
    customers = spark.sql("SELECT 'c' AS customer_sk_id, 'pro' AS plan, TIMESTAMP '2024-05-06 12:00:00' AS created_at")
    products = spark.sql("SELECT 'p' AS product_sk_id, 'food' AS category")
    rows = analysis.revenue_by_category_and_plan(fact, customers, products, {"customer_sk_id": {"c": 4}, "product_sk_id": {}}).collect()
    assert [(r.category, r.plan, r.order_count) for r in rows] == [("food", "pro", 1)]
    assert [r.order_rows for r in analysis.monthly_revenue_by_signup_cohort(fact, customers, {"c": 4}).collect()] == [1]


def test_unrelated_rows_are_counted_by_key(spark):
    from tallyspark.operators.quality import RELATIONSHIPS, Check, run_checks

    child = spark.createDataFrame([("a",)] * 5 + [("b",), (None,)] + [("z",)] * 40, "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    report = run_checks({"child": child, "parent": parent}, [Check("child", RELATIONSHIPS, "k", parent="parent", parent_field="id")])
    assert [r.failures for r in report.collect()] == [41]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Join", 1)[1]  # before the join


@pytest.mark.parametrize("period", ["day", "month"])
def test_fact_is_brought_together_before_its_keys_are_hashed(spark, period):
    from tallyspark.plans.models import ShopModels
    from tests.sample_shop import SAMPLE_AS_OF, sample_sources

    models = ShopModels(spark, sample_sources(spark, prefix="together"), SAMPLE_AS_OF)
    stored = models.fct_orders_by(period)
    above, below = stored._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions", 1)
    assert "md5" in above and "md5" not in below
    assert sorted(map(str, stored.collect())) == sorted(map(str, models.fct_orders.collect()))


def test_fact_shuffles_orders_only_by_day(spark):
    from tallyspark.operators import star
    from tallyspark.plans.models import ShopModels
    from tests.sample_shop import SAMPLE_AS_OF, sample_sources

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        models = ShopModels(spark, sample_sources(spark, prefix="odd"), SAMPLE_AS_OF)
        plan = models.fct_orders_by("day")._jdf.queryExecution().executedPlan().toString()
        assert [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "created_at" in line] == []
        plain = star.int_orders_net(models.stg_orders).select("order_id", "customer_id", "product_id")
        for dim, key, natural, surrogate in ((models.dim_customers, "customer_id", "customer_nk", "customer_sk_id"), (models.dim_products, "product_id", "product_nk", "product_sk_id")):
            plain = plain.join(dim.select(F.col(natural).alias(key), surrogate), key, "left")
        columns = ["order_id", "customer_sk_id", "product_sk_id"]
        found = models.fct_orders.withColumnRenamed("order_nk", "order_id").select(columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.select(columns).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("most", [0, 100])
def test_odd_keys_repeat_rows_as_their_table_does(spark, monkeypatch, most):
    from tallyspark.operators import joins

    monkeypatch.setattr(joins, "MOST_BROADCAST", most)
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "b")], "id int, k string")
    table = spark.createDataFrame([("a",), ("b",), ("b",), ("d",), ("d",), (None,)], "nk string")
    odd = joins.odd_keys(left, "k", table, "nk", "known")
    assert sorted(map(tuple, odd.collect())) == [("b", True), ("b", True), ("c", False)]
    assert [r.id for r in salted_join(left, odd, "k", "k").orderBy("id").collect()] == [1, 2, 2, 3, 4, 5, 5]


def test_surrogate_keys_are_counted_by_hash(spark):
    from tallyspark.operators.quality import RELATIONSHIPS, UNIQUE, Check, run_checks

    child = spark.createDataFrame([("a",)] * 3 + [("b",), ("b",), ("c",), (None,), (None,)], "x_sk_id string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "id_sk_id string")
    checks = [Check("child", UNIQUE, "x_sk_id"), Check("child", RELATIONSHIPS, "x_sk_id", parent="parent", parent_field="id_sk_id")]
    report = run_checks({"child": child, "parent": parent}, checks)
    assert {r.check: r.failures for r in report.collect()} == {UNIQUE: 2, RELATIONSHIPS: 3}
    shuffles = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("x_sk_id" in line for line in shuffles)


def test_current_version_notes_each_time_once(spark):
    from tallyspark.operators.history import latest_versions, version_order, versions

    times = {"o1": [(5, None), (5, 5)], "o2": [(1, 9), (8, None)], "o3": [(4, None)]}
    orders = spark.createDataFrame([(o, c, u) for o, rows in times.items() for c, u in rows], "order_nk_id string, c long, u long").selectExpr(
        "order_nk_id", "'c' AS customer_nk_id", "'p' AS product_nk_id", "'shipped' AS order_status", "CAST(1 AS decimal(18,0)) AS amount_cents",
        "CAST(0 AS decimal(18,0)) AS discount_cents", "'paid' AS acquisition_channel", "timestamp_micros(c) AS created_at", "timestamp_micros(u) AS updated_at",
    )
    found = latest_versions(versions(orders, None)).selectExpr("order_nk_id", "unix_micros(created_at)", "unix_micros(updated_at)")
    assert sorted(map(tuple, found.collect())) == [("o1", 5, 5), ("o2", 1, 9), ("o3", 4, None)]
    noted = versions(orders, None).select(version_order().alias("v")).schema["v"].dataType.names
    assert not {"order_nk_id", "updated_at"} & set(noted)


def test_changes_that_do_not_load_keep_only_their_ids(spark):
    from tallyspark.plans.incremental import last_change_per_batch, without_idle_values

    # the last change of order "a" is behind the mark, so the one before it does not load either
    rows = spark.sql("SELECT * FROM VALUES (1, 1, 'a', true, 'x'), (2, 1, 'a', false, 'y'), (3, 1, 'b', true, 'z') AS t(change_id, batch_id, order_nk_id, loads, order_status)")
    kept = without_idle_values(rows)
    assert [r.order_status for r in kept.orderBy("change_id").collect()] == ["x", None, "z"]
    assert [r.order_status for r in last_change_per_batch(kept).where("loads").collect()] == ["z"]


@pytest.mark.parametrize("most", [0, 100])
def test_repeated_keys_repeat_rows_as_their_table_does(spark, monkeypatch, most):
    from tallyspark.operators import joins

    monkeypatch.setattr(joins, "MOST_BROADCAST", most)
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "b")], "id int, k string")
    table = spark.createDataFrame([("a",), ("b",), ("b",), ("d",), ("d",), (None,), (None,)], "k string")
    repeated = joins.repeated_keys(table, "k")
    assert sorted(r.k for r in repeated.collect()) == ["b", "b", "d", "d"]
    assert [r.id for r in salted_join(left, repeated, "k", "k").orderBy("id").collect()] == [1, 2, 2, 3, 4, 5, 5]


def test_marts_shuffle_orders_only_for_attributes_that_they_read(spark):
    from tallyspark.plans.models import ShopModels
    from tests.sample_shop import SAMPLE_AS_OF, sample_sources

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        models = ShopModels(spark, sample_sources(spark, prefix="attributes"), SAMPLE_AS_OF)
        for mart, joined in ((models.mart_daily_revenue, ["customer_key"]), (models.mart_customer_lifetime_value, []), (models.enriched_rows, [])):
            plan = mart._jdf.queryExecution().executedPlan().toString()
            shuffles = [line.split("hashpartitioning(", 1)[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]
            assert sorted({s.split("#", 1)[0] for s in shuffles if "__salt" in s}) == joined
        plan = models.mart_daily_revenue._jdf.queryExecution().executedPlan().toString().splitlines()
        below = [plan[i + 1].split("[", 1)[1] for i, line in enumerate(plan) if "Exchange hashpartitioning(customer_key" in line]
        orders = next(columns for columns in below if "revenue_usd" in columns)
        assert "order_day" in orders and "product_key" not in orders
        assert models.enriched_rows.count() == models.int_orders_enriched.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_fact_and_current_statuses_are_shuffled_once(spark):
    from tallyspark.operators import analysis, history

    # made-up orders; "o3" has two rows in the fact, one of them without status
    fact = spark.createDataFrame(
        [("o1", "shipped"), ("o2", "pending"), ("o3", "shipped"), ("o3", None), ("o4", None), ("o5", "pending"), ("o8", "paid"), ("o8", "shipped"), (None, "x")],
        "order_nk string, status string",
    )
    rows = [("o1", "pending", 1), ("o1", "shipped", 2), ("o2", "shipped", 1), ("o3", "shipped", 1), ("o4", None, 1), ("o6", "pending", 1), ("o7", None, 1), ("o8", "shipped", 1)]
    orders = spark.createDataFrame(rows, "order_nk_id string, order_status string, t long").selectExpr(
        "order_nk_id", "'c' AS customer_nk_id", "'p' AS product_nk_id", "order_status", "CAST(1 AS decimal(18,0)) AS amount_cents", "CAST(0 AS decimal(18,0)) AS discount_cents",
        "'paid' AS acquisition_channel", "timestamp_micros(t) AS created_at", "timestamp_micros(t) AS updated_at", "t AS change_id",
    )
    full = history.current_order_state(orders, orders.limit(0)).select("order_nk_id", "order_status")
    state = history.current_statuses(orders, orders.limit(0))
    assert sorted(map(str, state.collect())) == sorted(map(str, full.collect()))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = analysis.fact_vs_state(fact, history.current_statuses(orders, orders.where("false")))
        assert sorted(map(tuple, found.collect())) == [
            ("o2", "pending", "shipped", True, True),
            ("o3", None, "shipped", True, True),
            ("o5", "pending", None, True, False),
            ("o6", None, "pending", False, True),
            ("o7", None, None, False, True),
            ("o8", "paid", "shipped", True, True),
        ]
        plan = found._jdf.queryExecution().executedPlan().toString()
        initial = plan.split("Initial Plan")[-1]
        assert initial.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_large_keys_are_counted_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(key):
        read.add(1)
        return key

    keys = ["a"] * 600 + [None] * 300 + [str(i) for i in range(100)]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select(noted("k").alias("k"))
    assert key_salts(rows, "k") == {"a": 16}  # rows without a key count in the total only
    assert read.value == len(keys)
