"""Each query against its reference SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tallyspark.operators import analysis, history, marts, quality, staging, star, views
from tallyspark.plans import incremental, jobs
from tallyspark.sources import changes
from tests.oracle import assert_matches

CASES = {
    "stg_orders": (jobs.stg_orders, staging.with_ctes(staging.STAGING_CTES, "SELECT * FROM stg_orders")),
    "stg_customers": (jobs.stg_customers, staging.with_ctes(staging.STAGING_CTES, "SELECT * FROM stg_customers")),
    "stg_products": (jobs.stg_products, staging.with_ctes(staging.STAGING_CTES, "SELECT * FROM stg_products")),
    "surrogate_key_map": (jobs.surrogate_key_map, marts.SURROGATE_KEY_MAP_SQL),
    "int_orders_prep": (jobs.int_orders_prep, marts.INT_ORDERS_PREP_SQL),
    "int_products_prep": (jobs.int_products_prep, marts.INT_PRODUCTS_PREP_SQL),
    "int_customers_prep": (jobs.int_customers_prep, marts.INT_CUSTOMERS_PREP_SQL),
    "int_orders_enriched": (jobs.int_orders_enriched, marts.INT_ORDERS_ENRICHED_SQL),
    "customer_last_order": (jobs.customer_last_order, marts.CUSTOMER_LAST_ORDER_SQL),
    "build_mart_daily_revenue": (jobs.build_mart_daily_revenue, marts.MART_DAILY_REVENUE_SQL),
    "build_mart_customer_lifetime_value": (jobs.build_mart_customer_lifetime_value, marts.MART_CUSTOMER_LIFETIME_VALUE_SQL),
    "int_orders_net": (jobs.int_orders_net, star.INT_ORDERS_NET_SQL),
    "build_dim_customers": (jobs.build_dim_customers, star.DIM_CUSTOMERS_SQL),
    "build_dim_products": (jobs.build_dim_products, star.DIM_PRODUCTS_SQL),
    "build_fct_orders_full": (jobs.build_fct_orders_full, star.FCT_ORDERS_SQL),
    "build_agg_daily_revenue": (jobs.build_agg_daily_revenue, star.AGG_DAILY_REVENUE_SQL),
    "build_rpt_customer_lifetime_value": (jobs.build_rpt_customer_lifetime_value, star.RPT_CUSTOMER_LIFETIME_VALUE_SQL),
    "check_null_product_ids": (jobs.check_null_product_ids, quality.NULL_PRODUCT_IDS_SQL),
    "check_duplicate_customer_ids": (jobs.check_duplicate_customer_ids, quality.DUPLICATE_CUSTOMER_IDS_SQL),
    "check_accepted_status_values": (jobs.check_accepted_status_values, quality.UNACCEPTED_STATUS_VALUES_SQL),
    "check_orders_unknown_customer": (jobs.check_orders_unknown_customer, quality.ORDERS_UNKNOWN_CUSTOMER_SQL),
    "revenue_by_category_and_plan": (jobs.revenue_by_category_and_plan, analysis.REVENUE_BY_CATEGORY_AND_PLAN_SQL),
    "top_customers_by_spend": (jobs.top_customers_by_spend, analysis.TOP_CUSTOMERS_BY_SPEND_SQL),
    "lineage_revenue_reconciliation": (jobs.lineage_revenue_reconciliation, analysis.LINEAGE_REVENUE_RECONCILIATION_SQL),
    "clv_lineage_reconciliation": (jobs.clv_lineage_reconciliation, analysis.CLV_LINEAGE_RECONCILIATION_SQL),
    "active_flag_disagreement": (jobs.active_flag_disagreement, analysis.ACTIVE_FLAG_DISAGREEMENT_SQL),
    "revenue_by_category_daily": (jobs.revenue_by_category_daily, analysis.REVENUE_BY_CATEGORY_DAILY_SQL),
    "monthly_revenue_by_signup_cohort": (jobs.monthly_revenue_by_signup_cohort, analysis.MONTHLY_REVENUE_BY_SIGNUP_COHORT_SQL),
    "top_products_by_revenue_per_category": (
        jobs.top_products_by_revenue_per_category,
        analysis.TOP_PRODUCTS_BY_REVENUE_PER_CATEGORY_SQL,
    ),
    "discount_share_by_channel_month": (jobs.discount_share_by_channel_month, analysis.DISCOUNT_SHARE_BY_CHANNEL_MONTH_SQL),
    "explore_daily_revenue_total": (jobs.explore_daily_revenue_total, views.EXPLORE_DAILY_REVENUE_TOTAL_SQL),
    "metric_query_channel_country": (jobs.metric_query_channel_country, views.METRIC_QUERY_CHANNEL_COUNTRY_SQL),
    "explore_daily_revenue_weekly": (jobs.explore_daily_revenue_weekly, views.EXPLORE_DAILY_REVENUE_WEEKLY_SQL),
    "explore_clv_by_plan_activity": (jobs.explore_clv_by_plan_activity, views.EXPLORE_CLV_BY_PLAN_ACTIVITY_SQL),
    "view_daily_revenue_monthly": (jobs.view_daily_revenue_monthly, views.VIEW_DAILY_REVENUE_MONTHLY_SQL),
    "view_clv_by_country_activity": (jobs.view_clv_by_country_activity, views.VIEW_CLV_BY_COUNTRY_ACTIVITY_SQL),
    "view_orders_monthly_status_channel": (
        jobs.view_orders_monthly_status_channel,
        views.VIEW_ORDERS_MONTHLY_STATUS_CHANNEL_SQL,
    ),
    "view_customers_signup_frames": (jobs.view_customers_signup_frames, views.VIEW_CUSTOMERS_SIGNUP_FRAMES_SQL),
    "view_products_catalog": (jobs.view_products_catalog, views.VIEW_PRODUCTS_CATALOG_SQL),
    "drill_order_count_cell": (jobs.drill_order_count_cell, views.DRILL_ORDER_COUNT_CELL_SQL),
    "orders_new_since_watermark": (jobs.orders_new_since_watermark, incremental.ORDERS_NEW_SINCE_WATERMARK_SQL),
    "late_order_rows_report": (jobs.late_order_rows_report, incremental.LATE_ORDER_ROWS_REPORT_SQL),
    "load_fct_orders_incremental": (jobs.load_fct_orders_incremental, incremental.LOAD_FCT_ORDERS_INCREMENTAL_SQL),
    "load_fct_orders_by_update_cursor": (
        jobs.load_fct_orders_by_update_cursor,
        incremental.LOAD_FCT_ORDERS_BY_UPDATE_CURSOR_SQL,
    ),
    "order_status_history": (jobs.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
    "stream_order_state": (jobs.stream_order_state, history.CURRENT_ORDER_STATE_SQL),
    "stream_daily_revenue": (jobs.stream_daily_revenue, history.CURRENT_STATE_DAILY_REVENUE_SQL),
}

CASES.update(
    {
        "source_scan_orders": (jobs.source_scan_orders, staging.SOURCE_SCAN_ORDERS_SQL),
        "conform_by_convention": (jobs.conform_order_changes, staging.CONFORM_ORDER_CHANGES_SQL),
        "check_daily_revenue_rules": (jobs.check_daily_revenue_rules, marts.DAILY_REVENUE_RULE_VIOLATIONS_SQL),
        "backfill_daily_revenue_range": (jobs.backfill_daily_revenue_range, marts.DAILY_REVENUE_MARCH_2024_SQL),
        "ingest_order_change_batches": (jobs.ingest_order_change_batches, changes.INGESTED_CHANGES_SQL),
        "materialize_view": (jobs.materialize_view, marts.INT_ORDERS_ENRICHED_SQL),
        "role_based_checks": (jobs.role_based_checks, quality.ROLE_BASED_CHECKS_SQL),
        "incremental_vs_current_state": (jobs.incremental_vs_current_state, incremental.INCREMENTAL_VS_CURRENT_STATE_SQL),
    }
)

SLOW = {"stream_daily_revenue", "load_fct_orders_by_update_cursor", "incremental_vs_current_state"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(n for n in CASES if n not in SLOW))
def test_matches_reference_sql_on_odd_rows(spark, name):
    from tests.conftest import data_root

    odd = f"{data_root()}/odd"
    job, sql = CASES[name]
    assert_matches(job(spark, odd), odd, sql)
