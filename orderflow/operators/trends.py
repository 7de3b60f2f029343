"""Breaks in the data's habits: days of unusual revenue, and shifting column values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.staging import INT_ORDERS_ENRICHED_SQL

WATCHED_COLUMNS = ("product_id", "category", "status", "city", "payment_method")


def _middle(values: Column, number: int) -> Column:
    """The sum of the middle two of ``number`` values, that is twice their median."""
    ordered = F.sort_array(values)
    return F.get(ordered, F.lit(number // 2 - 1)) + F.get(ordered, F.lit(number // 2))


def revenue_alerts(enriched: DataFrame, days: int = 28, factor: int = 5) -> DataFrame:
    """Dates on which a city's revenue, or all revenue, breaks with the ``days`` before.

    A date stands out if its revenue is further from their median than ``factor`` times
    their median distance from it. ``days`` is even; dates without sales count with
    revenue 0. Sums are kept in cents and medians doubled, so that comparisons are
    exact. Orders are first added up by date and city; what is then compared is one row
    per date and city."""
    cents = (F.sum("amount") * 100).cast("bigint").alias("cents")
    by_city = enriched.where("is_successful").groupBy("order_date", "city").agg(cents)
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("city")), F.struct(F.lit("city").alias("scope"), F.col("city"))
    )
    daily = by_city.select("order_date", "cents", F.explode(scopes).alias("_of")).select("_of.*", "order_date", "cents")
    latest = by_city.agg(F.max("order_date")).scalar()
    first = daily.groupBy("scope", "city").agg(F.min("order_date").alias("first"))
    every_date = first.select("scope", "city", F.explode(F.sequence("first", latest)).alias("order_date"), F.lit(0).cast("bigint").alias("cents"))
    series = daily.unionByName(every_date).groupBy("scope", "city", "order_date").agg(F.sum("cents").alias("cents"))
    before = Window.partitionBy("scope", "city").orderBy("order_date").rowsBetween(-days, -1)
    judged = series.withColumn("past", F.collect_list("cents").over(before)).where(F.size("past") == days)
    judged = judged.withColumn("middle", _middle(F.col("past"), days))
    judged = judged.withColumn("around", _middle(F.transform("past", lambda x: F.abs(x * 2 - F.col("middle"))), days))
    off = F.col("cents") * 2 - F.col("middle")
    return judged.where((F.col("middle") > 0) & (F.abs(off) * 2 > F.col("around") * factor)).select(
        "scope",
        "city",
        "order_date",
        (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("revenue"),
        (F.col("middle") / 200).alias("expected"),
        (F.col("around") / 400).alias("spread"),
        F.when(off < 0, "drop").otherwise("surge").alias("kind"),
    )


def value_drift(raw: DataFrame, columns: tuple[str, ...] = WATCHED_COLUMNS) -> DataFrame:
    """How the mix of each column's stored values changes from one landing week to the next.

    Per week and column: its rows, distinct values, values never seen before, values gone
    since the previous week with rows, and ``shift``, half the sum of all changes in
    share. Every value's share is set against its share a week earlier by adding it to the
    following week with the opposite sign, so that no week is joined to another."""
    week = F.date_trunc("week", "ingested_at").cast("date").alias("week_start")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = raw.where("ingested_at IS NOT NULL").select(week, values).groupBy("week_start", "column_name", "value").agg(F.count("*").alias("n"))
    weeks = counts.where(F.col("column_name") == columns[0]).groupBy("week_start").agg(F.sum("n").alias("rows"))
    in_order = Window.orderBy("week_start")  # one row per week
    weeks = weeks.withColumns({"next_week": F.lead("week_start").over(in_order), "before": F.lag("week_start").over(in_order)})
    first = F.min("week_start").over(Window.partitionBy("column_name", "value"))
    shares = counts.join(weeks, "week_start").withColumns({"share": F.col("n") / F.col("rows"), "is_new": first == F.col("week_start")})
    entry = lambda week, share, now: F.struct(week.alias("week_start"), share.alias("share"), F.lit(now).alias("now"), (F.col("is_new") & F.lit(bool(now))).alias("is_new"))
    entries = F.array(entry(F.col("week_start"), F.col("share"), 1), entry(F.col("next_week"), -F.col("share"), 0))
    changes = shares.select("column_name", "value", F.inline(entries)).where("week_start IS NOT NULL")
    per_value = changes.groupBy("week_start", "column_name", "value").agg(F.sum("share").alias("change"), F.max("now").alias("now"), F.max("is_new").alias("is_new"))
    drift = per_value.groupBy("week_start", "column_name").agg(
        F.sum("now").cast("bigint").alias("distinct_values"),
        F.count_if("is_new").alias("new_values"),
        F.count_if(F.col("now") == 0).alias("gone_values"),
        (F.sum(F.abs("change")) / 2).alias("shift"),
    )
    later = F.col("before").isNotNull()
    return drift.join(weeks, "week_start").select(
        "week_start", "column_name", "rows", "distinct_values", "new_values",
        F.when(later, F.col("gone_values")).alias("gone_values"), F.when(later, F.col("shift")).alias("shift"),
    )


REVENUE_ALERTS_SQL = f"""
WITH sales AS (SELECT order_date, city, amount FROM ({INT_ORDERS_ENRICHED_SQL}) AS e WHERE is_successful),
scoped AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS city, order_date, amount FROM sales
           UNION ALL SELECT 'city', city, order_date, amount FROM sales),
dates AS (SELECT scope, city, CAST(unnest(generate_series(min(order_date), (SELECT max(order_date) FROM sales), INTERVAL 1 DAY)) AS DATE) AS order_date
          FROM scoped GROUP BY scope, city),
daily AS (SELECT d.scope, d.city, d.order_date, coalesce(sum(s.amount), 0) AS revenue
          FROM dates d LEFT JOIN scoped s ON s.scope = d.scope AND s.city IS NOT DISTINCT FROM d.city AND s.order_date = d.order_date GROUP BY ALL),
past AS (SELECT a.scope, a.city, a.order_date, a.revenue, median(CAST(b.revenue AS DOUBLE)) AS expected, list(CAST(b.revenue AS DOUBLE)) AS before
         FROM daily a JOIN daily b ON b.scope = a.scope AND b.city IS NOT DISTINCT FROM a.city AND b.order_date BETWEEN a.order_date - 28 AND a.order_date - 1
         GROUP BY a.scope, a.city, a.order_date, a.revenue HAVING count(*) = 28),
judged AS (SELECT *, list_median(list_transform(before, lambda x: abs(x - expected))) AS spread FROM past)
SELECT scope, city, order_date, CAST(revenue AS DECIMAL(20, 2)) AS revenue, expected, spread,
       CASE WHEN revenue < expected THEN 'drop' ELSE 'surge' END AS kind
FROM judged WHERE expected > 0 AND abs(CAST(revenue AS DOUBLE) - expected) > 5 * spread + 1e-6
"""

_VALUES_SQL = " UNION ALL ".join(f"SELECT week_start, '{c}' AS column_name, {c} AS value FROM landed" for c in WATCHED_COLUMNS)

VALUE_DRIFT_SQL = f"""
WITH landed AS (SELECT *, CAST(date_trunc('week', ingested_at AT TIME ZONE 'UTC') AS DATE) AS week_start FROM raw_orders WHERE ingested_at IS NOT NULL),
counts AS (SELECT week_start, column_name, value, count(*) AS n FROM ({_VALUES_SQL}) AS v GROUP BY ALL),
weeks AS (SELECT week_start, count(*) AS total, lag(week_start) OVER (ORDER BY week_start) AS before, lag(count(*)) OVER (ORDER BY week_start) AS total_before
          FROM landed GROUP BY week_start),
known AS (SELECT column_name, value, min(week_start) AS first FROM counts GROUP BY column_name, value),
pairs AS (
  SELECT w.week_start, k.column_name, w.total, w.before, w.total_before, k.first, coalesce(a.n, 0) AS now, coalesce(b.n, 0) AS earlier
  FROM weeks w CROSS JOIN known k
  LEFT JOIN counts a ON a.week_start = w.week_start AND a.column_name = k.column_name AND a.value IS NOT DISTINCT FROM k.value
  LEFT JOIN counts b ON b.week_start = w.before AND b.column_name = k.column_name AND b.value IS NOT DISTINCT FROM k.value)
SELECT week_start, column_name, total AS rows, count(*) FILTER (now > 0) AS distinct_values,
       count(*) FILTER (now > 0 AND first = week_start) AS new_values,
       CASE WHEN before IS NOT NULL THEN count(*) FILTER (now = 0 AND earlier > 0) END AS gone_values,
       CASE WHEN before IS NOT NULL THEN sum(abs(now / total - earlier / total_before)) / 2 END AS shift
FROM pairs GROUP BY week_start, column_name, total, before
"""
