"""Active customers over days, weeks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.staging import INT_ORDERS_ENRICHED_SQL


def customer_days(enriched: DataFrame) -> DataFrame:
    """Each customer's days with a successful order, once per city."""
    bought = enriched.where(F.col("is_successful") & F.col("user_id").isNotNull())
    return bought.select("order_date", "city", "user_id").distinct()


def active_customers(days: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct customers in the last 1, 7 and 30 days of every date with orders, per city
    and over all cities.

    ``days`` holds ``customer_days``. A customer counts from an active day on until the
    span has passed or the next active day takes over, so nobody counts twice, and a
    running sum of arrivals and departures gives every date's count. Each customer's days
    are collected once and serve all scopes; the sums run over one row per city and date."""
    visits = days.groupBy("user_id").agg(F.sort_array(F.collect_set(F.struct("city", "order_date"))).alias("_visits"))
    dates = F.array_sort(F.array_distinct("_visits.order_date"))
    everywhere = F.transform(dates, lambda date: F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("city"), date.alias("order_date")))
    own_city = F.transform("_visits", lambda visit: F.struct(F.lit("city").alias("scope"), visit.city.alias("city"), visit.order_date.alias("order_date")))

    def with_next(visits):
        def following(visit, i):
            after = F.get(visits, i + 1)
            return F.struct(visit.scope.alias("scope"), visit.city.alias("city"), visit.order_date.alias("order_date"),
                            F.when(after.city.eqNullSafe(visit.city), after.order_date).alias("_next"))
        return F.transform(visits, following)

    scoped = visits.select(everywhere.alias("_all"), own_city.alias("_city"))
    scoped = scoped.select(F.inline(F.concat(with_next(F.col("_all")), with_next(F.col("_city")))))
    change = lambda date, steps: F.struct(date.alias("date"), *[F.lit(step).alias(f"_{span}") for span, step in zip(spans, steps)])
    arrives = change(F.col("order_date"), [1] * len(spans))
    leaves = [change(F.least(F.date_add("order_date", span), F.col("_next")), [-(other == span) for other in spans]) for span in spans]
    changes = scoped.select("scope", "city", F.inline(F.array(arrives, *leaves)))
    sums = changes.groupBy("scope", "city", "date").agg(F.max(f"_{spans[0]}").alias("_present"), *[F.sum(f"_{span}").alias(f"_{span}") for span in spans])
    until = Window.partitionBy("scope", "city").orderBy("date")
    running = sums.select("*", *[F.sum(f"_{span}").over(until).alias(f"customers_{span}d") for span in spans])
    return running.where("_present = 1").select("scope", F.col("date").alias("order_date"), "city", *[f"customers_{span}d" for span in spans])


ACTIVE_CUSTOMERS_SQL = f"""
WITH days AS (
  SELECT DISTINCT order_date, city, user_id FROM ({INT_ORDERS_ENRICHED_SQL}) AS e WHERE is_successful AND user_id IS NOT NULL),
scoped AS (
  SELECT DISTINCT 'all' AS scope, order_date, CAST(NULL AS VARCHAR) AS city, user_id FROM days
  UNION ALL SELECT 'city', order_date, city, user_id FROM days)
SELECT d.scope, d.order_date, d.city,
       count(DISTINCT CASE WHEN s.order_date = d.order_date THEN s.user_id END) AS customers_1d,
       count(DISTINCT CASE WHEN s.order_date > d.order_date - 7 THEN s.user_id END) AS customers_7d,
       count(DISTINCT s.user_id) AS customers_30d
FROM (SELECT DISTINCT scope, order_date, city FROM scoped) AS d
JOIN scoped AS s ON s.scope = d.scope AND s.city IS NOT DISTINCT FROM d.city
  AND s.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY ALL
"""
