"""Operational metrics over the raw table and the enriched model.

Each metric is a single aggregate pass (partial aggregation before any
shuffle). A clock such as ``as_of`` is an explicit Column argument, usually a
scalar subquery over the raw table, never the wall clock, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.measures import avg_as_double, count_where, sum_where
from orderflow.functions.times import seconds_between
from orderflow.operators.ranking import join_null_safe
from orderflow.operators.staging import INT_ORDERS_ENRICHED_SQL as _ENRICHED_SQL
from orderflow.schema import RAW_COLUMNS


def raw_table_stats(raw: DataFrame) -> DataFrame:
    """Total rows and newest ingestion time; one row, also for an empty table."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.max("ingested_at").alias("latest_ingested_at"),
    )


def _since(as_of: Column, minutes: int) -> Column:
    return F.col("ingested_at") >= as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def recent_ingest_counts(raw: DataFrame, as_of: Column) -> DataFrame:
    """Rows ingested in the last 1 and 5 minutes before ``as_of``: the lower
    bound is inclusive and there is no upper bound. Older rows are filtered out
    first, so that the scan can skip them; in a table divided by ``ingest_date``
    it opens the latest days only."""
    if "ingest_date" in raw.columns:
        raw = raw.where(F.col("ingest_date") >= F.to_date(as_of - F.expr("INTERVAL 5 MINUTES")))
    return raw.where(_since(as_of, 5)).agg(
        count_where(_since(as_of, 1)).alias("rows_last_1m"),
        count_where(_since(as_of, 5)).alias("rows_last_5m"),
    ).select(as_of.cast("timestamp").alias("as_of"), "rows_last_1m", "rows_last_5m")


def status_breakdown(raw: DataFrame) -> DataFrame:
    """Rows per stored status, compared exactly (no cleaning), and their share
    of all rows as an unrounded percentage."""
    total = raw.agg(F.count(F.lit(1))).scalar()
    return raw.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
        "status", "rows", (F.col("rows") * F.lit(100.0) / total).alias("pct")
    )


def sort_status_breakdown(breakdown: DataFrame) -> DataFrame:
    """Presentation order of the status breakdown: most rows first, ties by
    status with NULL last."""
    return breakdown.orderBy(F.desc("rows"), F.asc_nulls_last("status"))


def top_cities(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stored city values with most rows, ties broken by city."""
    counts = raw.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc_nulls_last("city")).limit(k)


def ingestion_metrics(raw: DataFrame, as_of: Column) -> DataFrame:
    """Rows landed in the last minute and hour before ``as_of``, rows per
    second over that hour, and the mean landing delay in milliseconds."""
    delay_ms = (F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / F.lit(1000.0)
    return raw.agg(
        count_where(_since(as_of, 1)).alias("events_last_minute"),
        count_where(_since(as_of, 60)).alias("events_last_hour"),
        F.avg(delay_ms).alias("avg_latency_ms"),
    ).select(
        as_of.cast("timestamp").alias("as_of"),
        "events_last_minute",
        "events_last_hour",
        (F.col("events_last_hour") / F.lit(3600.0)).alias("events_per_second"),
        "avg_latency_ms",
    )


def revenue_kpis(enriched: DataFrame, as_of: Column) -> DataFrame:
    """Today's revenue and orders (today being the UTC date of ``as_of``),
    all-time revenue and average order value, over successful orders."""
    today = F.to_date(as_of)
    is_today = F.col("order_date") == today
    return (
        enriched.where("is_successful")
        .agg(
            sum_where(is_today, F.col("amount")).cast("decimal(20,2)").alias("todays_revenue"),
            F.count_distinct(F.when(is_today, F.col("order_id"))).alias("todays_orders"),
            F.sum("amount").cast("decimal(20,2)").alias("all_time_revenue"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            today.alias("as_of_date"),
            F.coalesce("todays_revenue", F.lit(0).cast("decimal(20,2)")).alias("todays_revenue"),
            "todays_orders",
            "all_time_revenue",
            avg_as_double(F.col("all_time_revenue"), F.col("_rows")).alias("avg_order_value"),
        )
    )


def ingest_batch_sizes(raw: DataFrame) -> DataFrame:
    """Rows, distinct orders and null-id rows per micro-batch, a batch being
    identified by its ``ingested_at`` value."""
    return raw.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        count_where(F.col("order_id").isNull()).alias("null_id_rows"),
    )


def null_count_alerts(raw: DataFrame, threshold: float = 1.0) -> DataFrame:
    """(ingestion day, column) pairs whose share of NULLs exceeds ``threshold``
    percent. All 13 columns are counted in one aggregate pass, then unpivoted."""
    columns = [c for c in RAW_COLUMNS if c != "ingested_at"]
    wide = raw.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_where(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = wide.unpivot(["ingest_date", "rows"], columns, "column_name", "null_rows")
    return long.select(
        "ingest_date",
        "column_name",
        "rows",
        "null_rows",
        (F.col("null_rows") * F.lit(100.0) / F.col("rows")).alias("null_pct"),
    ).where(F.col("null_pct") > threshold)


def ingest_latency_percentiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of landing delay (seconds)
    per ingestion day; rank error is about 1/``accuracy`` of the day's rows.
    The sketch is a mergeable aggregate, so hot days are pre-aggregated per
    task before the shuffle."""
    latency = seconds_between(F.col("ingested_at"), F.col("event_ts"))
    pct = F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy)
    return (
        raw.where(F.col("event_ts").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy(F.to_date("ingested_at").alias("ingest_date"))
        .agg(F.count(F.lit(1)).alias("rows"), pct.alias("_p"))
        .select(
            "ingest_date",
            "rows",
            F.col("_p")[0].alias("p50_s"),
            F.col("_p")[1].alias("p90_s"),
            F.col("_p")[2].alias("p99_s"),
        )
    )


def approx_amount_quantiles(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of order amount per category."""
    pct = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return stg.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), pct.alias("_p")).select(
        "category",
        "rows",
        F.col("_p")[0].cast("decimal(10,2)").alias("median_amount"),
        F.col("_p")[1].cast("decimal(10,2)").alias("p95_amount"),
    )


def approx_daily_unique_customers(enriched: DataFrame, size_log2: int = 12) -> DataFrame:
    """Per (order_date, city) over successful orders: exact distinct orders and an
    estimate of distinct customers.

    The estimate comes from a sketch of 2**``size_log2`` slots (standard error 1.6 % for
    12) that holds small groups one by one. Orders are reduced to one row each, with
    their customers, so that one scan and one large shuffle serve both counts."""
    orders = enriched.where("is_successful").groupBy("order_date", "city", "order_id").agg(F.collect_set("user_id").alias("users"))
    customers = orders.select("order_date", "city", F.posexplode_outer("users").alias("place", "user_id"))
    return customers.groupBy("order_date", "city").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(size_log2))).alias("approx_customers"),
    )


def late_landed_revenue(enriched: DataFrame) -> DataFrame:
    """Per order date, successful revenue and the part of it that landed on a
    later UTC day than the order date."""
    late = F.coalesce(F.to_date("ingested_at") > F.col("order_date"), F.lit(False))
    agg = enriched.where("is_successful").groupBy("order_date").agg(
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        count_where(late).alias("late_rows"),
        sum_where(late, F.col("amount")).cast("decimal(20,2)").alias("late_revenue"),
    )
    return agg.withColumn("late_pct", F.col("late_revenue").cast("double") * 100 / F.col("revenue").cast("double"))


def data_profile(raw: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Completeness of the raw table, distinct and repeated orders, and the
    share of broker messages whose body decodes to at least one field.

    ``decoded_messages`` is the output of ``decode_order_messages``. Its
    counts enter as one scalar subquery, so each input is scanned once."""
    from orderflow.operators.messages import decoded_any_field

    null_cells = F.expr(" + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in RAW_COLUMNS))
    msg_stats = decoded_messages.agg(
        F.struct(
            F.count(F.lit(1)).alias("messages"),
            count_where(decoded_any_field()).alias("parseable"),
        )
    ).scalar()
    stats = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(null_cells).alias("null_cells"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count("order_id").alias("_id_rows"),
    )
    n_cols = len(RAW_COLUMNS)
    return stats.select(
        "raw_rows",
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        F.when(
            F.col("raw_rows") > 0,
            F.lit(100.0) * (F.lit(1.0) - F.coalesce("null_cells", F.lit(0)) / (F.col("raw_rows") * F.lit(float(n_cols)))),
        ).alias("completeness_pct"),
        "distinct_orders",
        (F.col("_id_rows") - F.col("distinct_orders")).alias("duplicate_order_rows"),
        msg_stats["messages"].alias("messages"),
        F.when(
            msg_stats["messages"] > 0, F.lit(100.0) * msg_stats["parseable"] / msg_stats["messages"]
        ).alias("parseable_pct"),
    )


# Equivalent SQL (DuckDB dialect) over ``raw_orders``, used to test the
# metrics above against an independent engine.


RAW_TABLE_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, max(ingested_at) AS latest_ingested_at FROM raw_orders
"""

RECENT_INGEST_COUNTS_SQL = """
SELECT a.m AS as_of,
       CAST(count(*) FILTER (WHERE r.ingested_at >= a.m - INTERVAL 1 MINUTE) AS BIGINT) AS rows_last_1m,
       CAST(count(*) FILTER (WHERE r.ingested_at >= a.m - INTERVAL 5 MINUTE) AS BIGINT) AS rows_last_5m
FROM raw_orders AS r, (SELECT max(ingested_at) AS m FROM raw_orders) AS a
GROUP BY a.m
"""

STATUS_BREAKDOWN_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS rows,
       count(*) * 100.0 / (SELECT count(*) FROM raw_orders) AS pct
FROM raw_orders GROUP BY status
"""

TOP_CITIES_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS rows FROM raw_orders
GROUP BY city ORDER BY rows DESC, city ASC NULLS LAST LIMIT 5
"""

INGESTION_METRICS_SQL = """
SELECT a.m AS as_of,
       CAST(count(*) FILTER (WHERE r.ingested_at >= a.m - INTERVAL 1 MINUTE) AS BIGINT) AS events_last_minute,
       CAST(count(*) FILTER (WHERE r.ingested_at >= a.m - INTERVAL 1 HOUR) AS BIGINT) AS events_last_hour,
       count(*) FILTER (WHERE r.ingested_at >= a.m - INTERVAL 1 HOUR) / 3600.0 AS events_per_second,
       avg((epoch_us(r.ingested_at) - epoch_us(r.event_ts)) / 1000.0) AS avg_latency_ms
FROM raw_orders AS r, (SELECT max(ingested_at) AS m FROM raw_orders) AS a
GROUP BY a.m
"""

REVENUE_KPIS_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
     d AS (SELECT CAST(max(ingested_at) AT TIME ZONE 'UTC' AS DATE) AS today FROM raw_orders)
SELECT d.today AS as_of_date,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.order_date = d.today), 0) AS DECIMAL(20,2)) AS todays_revenue,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.order_date = d.today) AS BIGINT) AS todays_orders,
       CAST(sum(e.amount) AS DECIMAL(20,2)) AS all_time_revenue,
       CAST(sum(e.amount) AS DOUBLE) / nullif(count(*), 0) AS avg_order_value
FROM d LEFT JOIN e ON e.is_successful
GROUP BY d.today
"""

INGEST_BATCH_SIZES_SQL = """
SELECT ingested_at, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_id_rows
FROM raw_orders GROUP BY ingested_at
"""

NULL_COUNT_ALERTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, '{c}' AS column_name,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) AS null_pct
FROM raw_orders GROUP BY 1"""
    for c in RAW_COLUMNS if c != "ingested_at"
) + ") AS t WHERE null_pct > 1"

LATE_LANDED_REVENUE_SQL = f"""
SELECT order_date, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(20,2)) AS late_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DOUBLE) * 100 / CAST(sum(amount) AS DOUBLE) AS late_pct
FROM (SELECT *, coalesce(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) > order_date, false) AS late
      FROM ({_ENRICHED_SQL}) AS e WHERE is_successful) AS t
GROUP BY order_date
"""
