"""Physical plans: no Python UDFs anywhere, staging filters and column
pruning reach the Parquet scan, and event-level windows are partitioned."""

from __future__ import annotations

import contextlib
import io

import pytest

from orderflow.operators import customers, marts, staging
from orderflow.plans import jobs

BATCH_JOBS = [
    "stg_orders", "int_orders_enriched", "mart_daily_revenue", "mart_order_funnel", "mart_top_products",
    "city_daily_revenue", "top_products_by_revenue", "status_breakdown", "data_profile", "decode_order_messages",
    "dedup_orders_batch", "order_price_audit", "customer_repeat_purchases", "null_count_alerts",
    "ingest_latency_percentiles", "approx_daily_unique_customers", "late_landed_revenue", "weekday_hour_orders",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, (name, node)


def test_staging_filters_and_pruning_reach_the_scan(spark, sf_tiny):
    plan = _plan(jobs.mart_daily_revenue(spark, sf_tiny))
    scan = plan[plan.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    for f in ("IsNotNull(order_id)", "IsNotNull(event_ts)", "GreaterThan(amount,0.00)", "In(status"):
        assert f in pushed, pushed
    schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    for unused in ("product_name", "unit_price", "payment_method", "ingested_at"):
        assert unused not in schema, schema


def test_decoding_parses_each_body_once(spark, sf_tiny):
    plan = _plan(jobs.decode_order_messages(spark, sf_tiny))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["order_segment_rank", "same_day_repeat_orders", "status_transitions", "order_status_latency"]
)
def test_event_level_windows_are_partitioned(spark, sf_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert windows
    for line in windows:
        # Every window is keyed by the piece of its group, so no group is
        # sorted by a single task however large it is.
        assert "_piece" in line, line


def test_rollup_makes_no_copies_of_ids_for_its_levels(spark, sf_tiny):
    plan = _plan(marts.revenue_rollup(staging.enriched_orders(jobs.read_raw_orders(spark, sf_tiny))))
    copied = [part.split("\n\n")[0] for part in plan.split(") Expand")[1:] if "Arguments:" in part.split("\n\n")[0]]
    assert copied
    for arguments in copied:
        assert "order_id" not in arguments and "user_id" not in arguments, arguments


def test_active_customers_sorts_no_table_of_visits(spark):
    days = spark.range(3).selectExpr("date'2026-01-05' AS order_date", "'Pune' AS city", "string(id) AS user_id")
    windows = [line for line in _plan(customers.active_customers(days)).splitlines() if "windowspecdefinition" in line]
    assert windows and not any("user_id" in line for line in windows)
