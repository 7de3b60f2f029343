"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderflow.operators import metrics, staging
from orderflow.plans import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_unique_customers_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{source}/raw_orders.parquet")
    enriched = staging.enriched_orders(raw).where("is_successful")
    exact = {
        (r["order_date"], r["city"]): r["n"]
        for r in enriched.groupBy("order_date", "city").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    got = jobs.approx_daily_unique_customers(spark, source).collect()
    assert len(got) == len(exact)
    errors = []
    for r in got:
        n = exact[(r["order_date"], r["city"])]
        if n == 0:
            assert r["approx_customers"] == 0
            continue
        errors.append(abs(r["approx_customers"] - n) / n)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_latency_percentiles_rank_error(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/raw_orders.parquet").where("event_ts is not null and ingested_at is not null")
    lat = raw.select(F.to_date("ingested_at").alias("d"),
                     ((F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / 1e6).alias("s")).collect()
    by_day: dict = {}
    for r in lat:
        by_day.setdefault(r["d"], []).append(r["s"])
    for r in jobs.ingest_latency_percentiles(spark, sf_small).collect():
        values = by_day[r["ingest_date"]]
        assert r["rows"] == len(values)
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            assert _within_rank(values, q, r[col]), (r["ingest_date"], col)


def test_amount_quantiles_rank_error(spark, odd_dir):
    stg = staging.stg_orders(spark.read.parquet(f"{odd_dir}/raw_orders.parquet"))
    amounts: dict = {}
    for r in stg.select("category", "amount").collect():
        amounts.setdefault(r["category"], []).append(r["amount"])
    for r in metrics.approx_amount_quantiles(stg).collect():
        values = amounts[r["category"]]
        assert r["rows"] == len(values)
        assert _within_rank(values, 0.5, r["median_amount"])
        assert _within_rank(values, 0.95, r["p95_amount"])
