"""Demand forecasts (held-out accuracy and a plain least-squares check) and
churn scores (recomputed in plain Python)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.operators import outlook, staging
from orderflow.plans import jobs


def test_forecast_fit_matches_least_squares(spark, sf_small):
    enriched = staging.enriched_orders(spark.read.parquet(f"{sf_small}/raw_orders.parquet"))
    got = outlook.demand_forecast(enriched, horizon=3, history_days=28).where("horizon = 1").collect()
    daily = outlook.daily_units(enriched).collect()
    end = max(r["order_date"] for r in daily)
    start = end - dt.timedelta(days=27)
    series: dict = {r["product_id"]: {} for r in daily}
    for r in daily:
        if start <= r["order_date"] <= end:
            series[r["product_id"]][r["order_date"]] = r["units"]
    assert {r["product_id"] for r in got} == set(series)
    for r in got[:25]:
        y = np.array([series[r["product_id"]].get(start + dt.timedelta(days=i), 0.0) for i in range(28)])
        slope, intercept = np.polyfit(np.arange(28.0), y, 1)
        assert math.isclose(r["trend_per_day"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["fitted_level"], y.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert r["forecast_units"] >= 0


def test_forecast_beats_no_demand_on_held_out_week(spark, sf_small):
    enriched = staging.enriched_orders(spark.read.parquet(f"{sf_small}/raw_orders.parquet"))
    last = enriched.agg(F.max("order_date")).first()[0]
    cutoff = last - dt.timedelta(days=21)
    held_out = (F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(cutoff + dt.timedelta(days=7)))
    train = enriched.where(F.col("order_date") <= F.lit(cutoff))
    forecast = {
        r[0]: r[1]
        for r in outlook.demand_forecast(train, horizon=7).groupBy("product_id").agg(F.sum("forecast_units")).collect()
    }
    actual = {
        r[0]: r[1]
        for r in outlook.daily_units(enriched).where(held_out).groupBy("product_id").agg(F.sum("units")).collect()
    }
    keys = set(forecast) | set(actual)
    model_err = sum(abs(forecast.get(k, 0.0) - actual.get(k, 0.0)) for k in keys)
    zero_err = sum(abs(actual.get(k, 0.0)) for k in keys)
    assert model_err < zero_err
    assert 0.5 < sum(forecast.values()) / sum(actual.values()) < 2.0


def test_churn_scores_match_plain_python(spark, odd_dir):
    enriched = staging.enriched_orders(spark.read.parquet(f"{odd_dir}/raw_orders.parquet"))
    got = {r["user_id"]: r for r in outlook.churn_risk(enriched).collect()}
    rows = enriched.where("is_successful and user_id is not null").select("user_id", "order_date").collect()
    end = max(r["order_date"] for r in rows)
    days: dict = {}
    for r in rows:
        days.setdefault(r["user_id"], set()).add(r["order_date"])
    gaps = sorted((max(d) - min(d)).days / (len(d) - 1) for d in days.values() if len(d) > 1)
    assert set(got) == set(days)
    for user, d in days.items():
        r = got[user]
        gap = (max(d) - min(d)).days / (len(d) - 1) if len(d) > 1 else None
        since = (end - max(d)).days
        assert r["days_since_last"] == since and r["active_days"] == len(d)
        if gap is not None:
            expected = max(gap, 1.0)
            assert math.isclose(r["risk_score"], 1 - math.exp(-max(since, 0) / expected), rel_tol=1e-9)
        assert 0.0 <= r["risk_score"] <= 1.0
        band = "high" if r["risk_score"] >= 0.8 else "medium" if r["risk_score"] >= 0.5 else "low"
        assert r["risk_band"] == band
    assert gaps


def test_every_product_sold_gets_a_forecast(spark, sf_small):
    enriched = staging.enriched_orders(spark.read.parquet(f"{sf_small}/raw_orders.parquet"))
    sold = enriched.where("is_successful and product_id is not null").select("product_id").distinct()
    assert sold.join(outlook.demand_forecast(enriched), "product_id", "left_anti").count() == 0


def _backtest_error(rows) -> float:
    """Squared error of the backtest, as a share of that of forecasting the mean."""
    tested = [(float(r.backtest_actual), r.backtest_forecast) for r in rows if r.backtest_actual is not None]
    mean = sum(a for a, _ in tested) / len(tested)
    return sum((a - f) ** 2 for a, f in tested) / sum((a - mean) ** 2 for a, _ in tested)


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_customer_value_backtest_beats_the_mean(spark, data_root, folder):
    rows = jobs.customer_lifetime_value(spark, f"{data_root}/{folder}").collect()
    assert len({r.user_id for r in rows}) == len(rows)
    assert all(r.forecast_30d >= 0 and math.isfinite(r.forecast_30d) for r in rows)
    assert all((r.backtest_actual is None) == (r.backtest_forecast is None) for r in rows)
    assert _backtest_error(rows) <= 0.85


def test_customer_value_by_hand(spark):
    # Made-up orders: 40 days of history, the backtest sees the first 10.
    day = dt.date(2024, 1, 1)
    orders = [("a", 0, 10), ("a", 3, 30), ("a", 9, 20), ("a", 39, 5), ("b", 5, 100), ("c", 20, 7), ("d", 9, 40)]

    def run(orders) -> dict:
        data = [(u, day + dt.timedelta(days=d), Decimal(a), True) for u, d, a in orders]
        rows = spark.createDataFrame(data, "user_id string, order_date date, amount decimal(10,2), is_successful boolean")
        return {r.user_id: r for r in outlook.customer_lifetime_value(rows).collect()}

    found = run(orders)
    # Orders by then: a 3, b 1, d 1: mean 5/3, spread 8/9, so chance explains all of it.
    assert found["a"].backtest_forecast == pytest.approx(5 / 3 * 30 / 10 * (60 + 20 * 40) / 23)
    assert (found["a"].revenue_to_date, found["a"].backtest_actual, found["b"].backtest_actual) == (65, 5, 0)
    assert found["c"].backtest_actual is None and found["c"].backtest_forecast is None
    later = run([*orders, ("b", 25, 900), ("e", 30, 1)])
    assert {u: later[u].backtest_forecast for u in "abd"} == {u: found[u].backtest_forecast for u in "abd"}
    only = run([("a", 0, 10)])["a"]
    assert only.forecast_30d == pytest.approx(300) and only.backtest_forecast is None
    assert run([]) == {}
