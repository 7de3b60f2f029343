"""Every query that has equivalent SQL returns the same rows as DuckDB running
that SQL over the same Parquet tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from orderflow.operators import customers, marts, metrics, orders, products, quality, staging, trends
from orderflow.plans import jobs

PAIRS = [
    ("stg_orders", staging.STG_ORDERS_SQL),
    ("int_orders_enriched", staging.INT_ORDERS_ENRICHED_SQL),
    ("rejected_raw_orders", staging.REJECTED_RAW_ORDERS_SQL),
    ("stg_orders_minimal", staging.STG_ORDERS_MINIMAL_SQL),
    ("order_segment_rank", orders.ORDER_SEGMENT_RANK_SQL),
    ("mart_daily_revenue", marts.MART_DAILY_REVENUE_SQL),
    ("mart_order_funnel", marts.MART_ORDER_FUNNEL_SQL),
    ("mart_top_products", marts.MART_TOP_PRODUCTS_SQL),
    ("revenue_summary", marts.REVENUE_SUMMARY_SQL),
    ("city_daily_revenue", marts.CITY_DAILY_REVENUE_SQL),
    ("city_status_share", marts.CITY_STATUS_SHARE_SQL),
    ("top_products_by_revenue", marts.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("incremental_daily_revenue", marts.MART_DAILY_REVENUE_SQL),
    ("raw_table_stats", metrics.RAW_TABLE_STATS_SQL),
    ("recent_ingest_counts", metrics.RECENT_INGEST_COUNTS_SQL),
    ("status_breakdown", metrics.STATUS_BREAKDOWN_SQL),
    ("top_cities", metrics.TOP_CITIES_SQL),
    ("ingestion_metrics", metrics.INGESTION_METRICS_SQL),
    ("revenue_kpis", metrics.REVENUE_KPIS_SQL),
    ("ingest_batch_sizes", metrics.INGEST_BATCH_SIZES_SQL),
    ("null_count_alerts", metrics.NULL_COUNT_ALERTS_SQL),
    ("late_landed_revenue", metrics.LATE_LANDED_REVENUE_SQL),
    ("run_quality_tests", quality.RUN_QUALITY_TESTS_SQL),
    ("duplicate_order_ids", quality.DUPLICATE_ORDER_IDS_SQL),
    ("unaccepted_status_values", quality.UNACCEPTED_STATUS_VALUES_SQL),
    ("not_null_violations", quality.NOT_NULL_VIOLATIONS_SQL),
    ("repeated_order_events", quality.REPEATED_ORDER_EVENTS_SQL),
    ("product_name_conflicts", quality.PRODUCT_NAME_CONFLICTS_SQL),
    ("city_spelling_variants", quality.CITY_SPELLING_VARIANTS_SQL),
    ("order_price_audit", quality.ORDER_PRICE_AUDIT_SQL),
    ("order_current_state", orders.ORDER_CURRENT_STATE_SQL),
    ("status_transitions", orders.STATUS_TRANSITIONS_SQL),
    ("order_fulfilment_times", orders.ORDER_FULFILMENT_TIMES_SQL),
    ("same_day_repeat_orders", orders.SAME_DAY_REPEAT_ORDERS_SQL),
    ("customer_repeat_purchases", orders.CUSTOMER_REPEAT_PURCHASES_SQL),
    ("payment_method_adoption", orders.PAYMENT_METHOD_ADOPTION_SQL),
    ("city_growth", orders.CITY_GROWTH_SQL),
    ("weekday_hour_orders", orders.WEEKDAY_HOUR_ORDERS_SQL),
    ("customer_cohort_retention", orders.CUSTOMER_COHORT_RETENTION_SQL),
    ("order_status_latency", orders.ORDER_STATUS_LATENCY_SQL),
    ("orders_with_references", orders.ORDERS_WITH_REFERENCES_SQL),
    ("revenue_alerts", trends.REVENUE_ALERTS_SQL),
    ("value_drift", trends.VALUE_DRIFT_SQL),
    ("active_customers", customers.ACTIVE_CUSTOMERS_SQL),
    ("product_history", products.PRODUCT_HISTORY_SQL),
    ("products_bought_together", products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("revenue_rollup", marts.REVENUE_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, data_root, folder, name, sql):
    source = f"{data_root}/{folder}"
    rows = assert_same_rows(getattr(jobs, name)(spark, source), source, sql)
    assert rows >= 0
