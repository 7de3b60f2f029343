"""Hand-worked marts on a few made-up orders, including a replayed row and an
all-cancelled product."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderflow.operators import marts, quality, staging
from orderflow.schema import RAW_SCHEMA

TS = dt.datetime(2024, 1, 1, 10, 0, 0)
B1 = dt.datetime(2024, 1, 1, 10, 0, 30)
B2 = dt.datetime(2024, 1, 1, 10, 1, 0)


def _row(order, user, product, category, qty, amount, status, ingested=B1):
    amount = Decimal(amount)
    return (order, user, product, f"name-{product}", category, qty, amount / qty, amount, status,
            " mumbai ", "UPI", TS, amount > 5000, ingested)


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up orders; o2 arrives twice, the second time in a later batch.
    rows = [
        _row("o1", "u1", "sku1", "Electronics", 1, "1000.00", "placed"),
        _row("o2", "u1", "sku1", "Electronics", 1, "1000.00", "delivered"),
        _row("o2", "u1", "sku1", "Electronics", 1, "1000.00", "delivered", B2),
        _row("o3", "u2", "sku2", "Electronics", 3, "3000.00", "shipped"),
        _row("o4", "u1", "sku3", "Fitness", 1, "600.00", "cancelled"),
        _row("o5", "u1", "sku4", "Fitness", 2, "6000.00", "confirmed"),
        # Rows the staging model drops: unaccepted status text, zero amount, no event time.
        _row("o6", "u3", "sku1", "Electronics", 1, "10.00", "Placed"),
        _row("o7", "u3", "sku1", "Electronics", 1, "0.00", "placed"),
        ("o8", "u3", "sku1", "x", "Electronics", 1, Decimal("1.00"), Decimal("1.00"), "placed", "Pune", "UPI",
         None, False, B1),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_staging_cleans_and_filters(golden):
    stg = staging.stg_orders(golden).collect()
    assert sorted(r["order_id"] for r in stg) == ["o1", "o2", "o2", "o3", "o4", "o5"]
    assert {r["city"] for r in stg} == {"Mumbai"}
    assert {r["payment_method"] for r in stg} == {"upi"}
    reasons = {r["order_id"]: r["reason"] for r in staging.rejected_raw_orders(golden).collect()}
    assert reasons == {"o6": "status_not_accepted", "o7": "amount_not_positive", "o8": "null_event_ts"}


def test_daily_revenue(golden):
    rows = {r["category"]: r for r in marts.mart_daily_revenue(staging.enriched_orders(golden)).collect()}
    e, f = rows["Electronics"], rows["Fitness"]
    assert (e["total_orders"], e["unique_customers"], e["gross_revenue"]) == (3, 2, Decimal("6000.00"))
    assert (e["avg_order_value"], e["total_units_sold"], e["high_value_orders"]) == (1500.0, 6, 0)
    assert (f["total_orders"], f["unique_customers"], f["gross_revenue"]) == (1, 1, Decimal("6000.00"))
    assert (f["avg_order_value"], f["total_units_sold"], f["high_value_orders"]) == (6000.0, 2, 1)
    summary = marts.revenue_summary(marts.mart_daily_revenue(staging.enriched_orders(golden))).first()
    assert (summary["total_revenue"], summary["total_orders"], summary["unique_customers"]) == (
        Decimal("12000.00"), 4, 3)


def test_order_funnel(golden):
    rows = {r["value_bucket"]: r for r in marts.mart_order_funnel(staging.enriched_orders(golden)).collect()}
    mid, high, premium = rows["mid"], rows["high"], rows["premium"]
    assert [mid[c] for c in ("total_orders", "placed", "confirmed", "shipped", "delivered", "cancelled")] == [
        3, 1, 0, 0, 2, 1]
    assert (mid["delivery_rate_pct"], mid["cancellation_rate_pct"]) == (Decimal("66.67"), Decimal("33.33"))
    assert mid["net_revenue"] == Decimal("3000.00")
    assert (high["shipped"], high["delivery_rate_pct"], high["net_revenue"]) == (1, Decimal("0.00"), Decimal("3000.00"))
    assert (premium["confirmed"], premium["net_revenue"]) == (1, Decimal("6000.00"))
    assert {r["payment_type"] for r in rows.values()} == {"digital"}


def test_top_products(golden):
    rows = {r["product_id"]: r for r in marts.mart_top_products(staging.enriched_orders(golden)).collect()}
    assert (rows["sku4"]["revenue_rank"], rows["sku4"]["category_revenue_rank"]) == (1, 1)
    assert (rows["sku1"]["revenue_rank"], rows["sku2"]["revenue_rank"]) == (2, 2)
    assert (rows["sku1"]["total_orders"], rows["sku1"]["total_revenue"], rows["sku1"]["total_units_sold"]) == (
        2, Decimal("3000.00"), 3)
    sku3 = rows["sku3"]
    assert (sku3["total_revenue"], sku3["total_units_sold"], sku3["avg_order_value"]) == (Decimal("0.00"), 0, None)
    assert (sku3["cancellation_rate_pct"], sku3["revenue_rank"], sku3["category_revenue_rank"]) == (
        Decimal("100.00"), 4, 2)


def test_quality_rules(golden):
    stg = staging.stg_orders(golden)
    enriched = staging.int_orders_enriched(stg)
    report = quality.run_quality_tests({
        "stg_orders": stg,
        "mart_daily_revenue": marts.mart_daily_revenue(enriched),
        "mart_top_products": marts.mart_top_products(enriched),
        "mart_order_funnel": marts.mart_order_funnel(enriched),
    }).collect()
    assert len(report) == 16
    failing = [(r["model"], r["column_name"], r["rule"], r["failures"]) for r in report if not r["passed"]]
    assert failing == [("stg_orders", "order_id", "unique", 1)]


def test_exact_percentages(spark):
    from orderflow.functions.measures import exact_pct

    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 0), (5, 4)], "n long, d long")
    got = [r[0] for r in df.select(exact_pct("n", "d")).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67"), None, Decimal("125.00")]


def test_empty_raw_table(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    enriched = staging.enriched_orders(empty)
    assert marts.mart_daily_revenue(enriched).count() == 0
    from orderflow.operators import metrics

    stats = metrics.raw_table_stats(empty).first()
    assert (stats["total_rows"], stats["latest_ingested_at"]) == (0, None)
