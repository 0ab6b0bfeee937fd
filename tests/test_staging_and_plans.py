"""Staging rules, source resolution, seeds, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import parse_flag
from tallyspark.operators.staging import conform, snake_case, type_by_convention
from tallyspark.plans import jobs
from tallyspark.sources.catalog import SourceConfig, read_source


def test_parse_flag(spark):
    df = spark.createDataFrame([(" Yes ",), ("0",), ("FALSE",), ("t",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_flag(F.col("v"))).collect()] == [True, False, False, True, None]
    bad = spark.createDataFrame([("maybe",)], "v string")
    with pytest.raises(Exception):
        bad.select(parse_flag(F.col("v"))).collect()


def test_conform_rules(spark):
    assert snake_case("OrderID") == "order_id" and snake_case("createdAt") == "created_at"
    assert type_by_convention("country") == "string"
    assert type_by_convention("unit_price_cents") == "decimal(38,9)"
    assert type_by_convention("order_date") == "timestamp"
    df = spark.createDataFrame([(1, "x", 5), (None, "y", 6)], "OrderID long, Country string, ItemCount long")
    out = conform(df, "order_id")
    assert out.columns == ["order_id", "country", "item_count"]
    assert dict(out.dtypes) == {"order_id": "string", "country": "string", "item_count": "decimal(38,9)"}
    assert out.count() == 1


def test_missing_declared_column_fails(spark, tmp_path):
    spark.createDataFrame([("o1",)], "order_id string").write.parquet(str(tmp_path / "shop_orders.parquet"))
    with pytest.raises(ValueError):
        read_source(spark, SourceConfig.for_directory(str(tmp_path)), "raw.orders")


def test_staging_keeps_repeats_and_drops_null_keys(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert jobs.stg_orders(spark, sf001).count() == raw.where("order_id is not null").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_pruned(spark, sf001):
    m = jobs.shop_models(spark, sf001)
    plan = _plan(m.mart_daily_revenue)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(order_id)" in plan or "IsNotNull(order_id)" in plan
    # the customer scan reads only the two columns the mart needs
    assert "ReadSchema: struct<customer_id:string,country:string>" in plan


def test_backfill_range_reaches_the_scan(spark, sf001):
    from datetime import datetime, timezone

    from tallyspark.functions.time import timestamp_literal

    m = jobs.shop_models(spark, sf001)
    lo = timestamp_literal(datetime(2024, 3, 1, tzinfo=timezone.utc))
    plan = _plan(m.stg_orders.where(F.col("created_at") >= lo))
    assert "GreaterThanOrEqual(created_at" in plan


def test_no_plan_uses_cartesian_products(spark, sf001):
    names = [
        "lineage_revenue_reconciliation",
        "clv_lineage_reconciliation",
        "top_products_by_revenue_per_category",
        "revenue_by_category_and_plan",
        "late_order_rows_report",
    ]
    for n in names:
        plan = _plan(getattr(jobs, n)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, n


def test_seed_loader_fails_on_malformed_record(spark, tmp_path):
    from tallyspark.sources.schemas import SEED_PRODUCTS
    from tallyspark.sources.seeds import load_seed

    p = tmp_path / "p.csv"
    # made-up seed rows; the second has a price that is not a number
    p.write_text('product_id,name,category,unit_price_cents,is_active\np1,"A, ""B""",food,100,yes\np2,C,food,abc,no\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        load_seed(spark, str(p), SEED_PRODUCTS).collect()
    p.write_text('product_id,name,category,unit_price_cents,is_active\np1,"A, ""B"" ",food,100,yes\np2,,food,,\n')
    rows = load_seed(spark, str(p), SEED_PRODUCTS).collect()
    assert rows[0]["name"] == 'A, "B" ' and rows[0]["is_active"] is True
    assert rows[1]["name"] is None and rows[1]["unit_price_cents"] is None and rows[1]["is_active"] is None


def test_seed_folder_loads_in_several_tasks(spark, tmp_path):
    from tallyspark.sources.schemas import SEED_PRODUCTS
    from tallyspark.sources.seeds import load_seed

    header = "product_id,name,category,unit_price_cents,is_active\n"
    for i in range(3):  # made-up exports; every name spans two lines
        (tmp_path / f"{i}.csv").write_text(header + "".join(f'p{i}-{j},"two\nlines",food,{j},no\n' for j in range(50)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500b")
    try:
        seed = load_seed(spark, str(tmp_path), SEED_PRODUCTS)
        assert seed.rdd.getNumPartitions() == 3
        assert seed.where("name = 'two\nlines'").select("product_id").distinct().count() == 150
        (tmp_path / "3.csv").write_text(header + "p4,C,food,abc,no\n")
        with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
            load_seed(spark, str(tmp_path), SEED_PRODUCTS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_recommended_settings_scale_with_input():
    from tallyspark.plans.settings import GIB, recommended_settings

    small = recommended_settings(10 * GIB, executors=2)
    huge = recommended_settings(100 * 1024 * GIB)
    assert int(huge["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"])
    per_partition = 100 * 1024 * GIB * 0.5 / int(huge["spark.sql.shuffle.partitions"])
    assert per_partition <= int(huge["spark.sql.adaptive.advisoryPartitionSizeInBytes"])
