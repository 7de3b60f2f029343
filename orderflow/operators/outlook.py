"""Forward-looking views: product demand, customer churn risk and customer value.

Both are built from per-key aggregates (per product-day, per customer), so a
best-selling product or a very active customer is pre-aggregated in every
task before anything is shuffled, and the models themselves are closed-form
aggregates (least-squares slope and intercept, means), not iterative fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_units(enriched: DataFrame) -> DataFrame:
    """Units sold per (product_id, order_date) over successful orders."""
    return (
        enriched.where(F.col("is_successful") & F.col("product_id").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("double").alias("units"))
    )


def demand_forecast(
    enriched: DataFrame,
    horizon: int = 7,
    history_days: int | None = None,
    trend_damping: float = 0.25,
    weekday_shrink: float = 0.75,
    as_of: Column | None = None,
) -> DataFrame:
    """Forecast daily units per product for the ``horizon`` days after
    ``as_of`` (default: the latest order date).

    Per product, over all days from the first order date on (or the last
    ``history_days``) with days without sales counted as 0: the level is the mean daily units and the trend the
    least-squares slope through them. The forecast for a day is the level
    plus ``trend_damping`` times the trend carried from the window's centre
    to that day, times a weekday factor (the weekday's mean over the overall
    mean, shrunk toward 1 by ``weekday_shrink``), floored at 0. Damping and
    shrinkage keep sparse, noisy series from swinging the forecast. Every
    product ever sold gets a forecast.
    """
    daily = daily_units(enriched)
    end = as_of if as_of is not None else daily.agg(F.max("order_date")).scalar()
    end = F.to_date(end)
    start = F.date_sub(end, history_days - 1) if history_days else daily.agg(F.min("order_date")).scalar()
    window_rows = daily.where((F.col("order_date") >= start) & (F.col("order_date") <= end))

    # Dense product-by-day history: one row per product and day of the window.
    products = daily.select("product_id").distinct()
    calendar = products.select("product_id", F.explode(F.sequence(start, end)).alias("order_date"))
    history = calendar.join(window_rows, ["product_id", "order_date"], "left").select(
        "product_id",
        "order_date",
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.datediff("order_date", start).cast("double").alias("day_index"),
        F.dayofweek("order_date").alias("weekday"),
    )

    fit = history.groupBy("product_id").agg(
        F.coalesce(F.regr_slope("units", "day_index"), F.lit(0.0)).alias("trend_per_day"),
        F.avg("units").alias("mean_units"),
    ).withColumn("fitted_level", F.col("mean_units"))
    weekday = history.groupBy("product_id", "weekday").agg(F.avg("units").alias("weekday_units"))

    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    steps = steps.withColumn("forecast_date", F.date_add(end, F.col("horizon"))).withColumn(
        "weekday", F.dayofweek("forecast_date")
    )
    joined = steps.join(weekday, ["product_id", "weekday"], "left")
    factor = F.when(
        F.col("mean_units") > 0,
        F.lit(1 - weekday_shrink) * F.coalesce("weekday_units", F.col("mean_units")) / F.col("mean_units")
        + F.lit(weekday_shrink),
    ).otherwise(F.lit(1.0))
    # Distance from the centre of the history window to the forecast day.
    reach = F.col("horizon") + F.datediff(end, start) / F.lit(2.0)
    raw_forecast = (F.col("fitted_level") + F.lit(trend_damping) * F.col("trend_per_day") * reach) * factor
    return joined.select(
        "product_id",
        "forecast_date",
        "horizon",
        F.greatest(raw_forecast, F.lit(0.0)).alias("forecast_units"),
        "fitted_level",
        "trend_per_day",
        factor.alias("weekday_factor"),
    )


def churn_risk(enriched: DataFrame, as_of: Column | None = None,
               high: float = 0.8, medium: float = 0.5) -> DataFrame:
    """Score each customer's risk of having stopped ordering, as of ``as_of``
    (default: the latest order date), from successful orders.

    A customer's typical gap is the mean number of days between their active
    days; a one-day customer gets the median gap of all repeat customers.
    Treating orders as arriving at that rate, the chance of seeing no order
    for ``days_since_last`` days is exp(-days_since_last / gap); the risk
    score is its complement, so a customer silent for much longer than their
    usual gap scores near 1. Bands: high from ``high``, medium from
    ``medium``, otherwise low.
    """
    rows = enriched.where(F.col("is_successful") & F.col("user_id").isNotNull())
    end = F.to_date(as_of if as_of is not None else rows.agg(F.max("order_date")).scalar())
    per_user = rows.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("active_days"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
    )
    gap = F.when(
        F.col("active_days") > 1,
        F.datediff("last_order_date", "first_order_date") / (F.col("active_days") - 1),
    )
    with_gap = per_user.withColumn("avg_gap_days", gap.cast("double"))
    typical = with_gap.agg(F.percentile_approx("avg_gap_days", 0.5)).scalar()
    expected = F.greatest(F.coalesce(F.col("avg_gap_days"), typical, F.lit(1.0)), F.lit(1.0))
    since = F.datediff(end, F.col("last_order_date"))
    score = F.lit(1.0) - F.exp(-F.greatest(since, F.lit(0)) / expected)
    return with_gap.select(
        "user_id",
        "orders",
        "first_order_date",
        "last_order_date",
        "active_days",
        "revenue",
        "avg_gap_days",
        since.alias("days_since_last"),
        score.alias("risk_score"),
        F.when(score >= high, "high").when(score >= medium, "medium").otherwise("low").alias("risk_band"),
    )


def customer_lifetime_value(enriched: DataFrame, horizon: int = 30, history_days: int = 365, typical_orders: int = 20) -> DataFrame:
    """Forecast what each customer spends in the ``horizon`` days after the latest order
    date, from successful orders, and how the same forecast did ``horizon`` days ago.

    A customer is expected to go on ordering at the rate of the last ``history_days``
    (fewer if the shop is younger), drawn toward the mean of all customers as far as
    chance alone would explain how much customers differ. An order is worth the
    customer's mean order, drawn toward everyone's as if they had placed
    ``typical_orders`` more of that value. Customers without an order by the day of the
    backtest have none."""
    rows = enriched.where(F.col("is_successful") & F.col("user_id").isNotNull()).select("user_id", "order_date", "amount")
    first, as_of = rows.agg(F.min("order_date")).scalar(), rows.agg(F.max("order_date")).scalar()
    ends = {"now": as_of, "then": F.date_sub(as_of, horizon)}
    starts = {name: F.greatest(first, F.date_sub(end, history_days - 1)) for name, end in ends.items()}
    day = F.col("order_date")
    recent = {name: (day >= starts[name]) & (day <= end) for name, end in ends.items()}
    customers = rows.groupBy("user_id").agg(
        F.sum("amount").cast("decimal(20,2)").alias("revenue_to_date"),
        F.coalesce(F.sum(F.when(day > ends["then"], F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("actual"),
        (F.min("order_date") <= ends["then"]).alias("known_then"),
        *[F.count_if(inside).cast("double").alias(f"orders_{name}") for name, inside in recent.items()],
        *[F.coalesce(F.sum(F.when(inside, F.col("amount"))).cast("double"), F.lit(0.0)).alias(f"spent_{name}") for name, inside in recent.items()],
    ).withColumn("known_now", F.lit(True))

    def forecast(name: str) -> Column:
        orders, spent = F.col(f"orders_{name}"), F.col(f"spent_{name}")
        known = customers.where(f"known_{name}")
        everyone = known.agg(F.struct(
            F.avg(orders).alias("orders"), F.var_pop(orders).alias("spread"), F.try_divide(F.sum(spent), F.sum(orders)).alias("value"),
        )).scalar()
        mean, value = everyone["orders"], F.coalesce(everyone["value"], F.lit(0.0))
        own = F.greatest(F.coalesce(1 - F.try_divide(mean, everyone["spread"]), F.lit(0.0)), F.lit(0.0))
        days = F.datediff(ends[name], starts[name]) + 1
        expected = (own * orders + (1 - own) * mean) * horizon / days
        return expected * (spent + typical_orders * value) / (orders + typical_orders)

    return customers.select(
        "user_id",
        "revenue_to_date",
        forecast("now").alias(f"forecast_{horizon}d"),
        F.when(F.col("known_then"), F.col("actual")).alias("backtest_actual"),
        F.when(F.col("known_then"), forecast("then")).alias("backtest_forecast"),
    )
