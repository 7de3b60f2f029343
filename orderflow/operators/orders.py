"""Order-level analytics: lifecycle state, status transitions, fulfilment,
repeat behaviour and trends over the staged and enriched models."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.measures import count_where, sum_where
from orderflow.operators.ranking import previous_within_groups, sequence_within_groups
from orderflow.operators.staging import (
    INT_ORDERS_ENRICHED_SQL,
    STG_ORDERS_MINIMAL_SQL,
    STG_ORDERS_SQL,
    add_order_segment,
)
from orderflow.schema import ORDER_STATUSES


def status_rank(col: Column) -> Column:
    """Position of a status in the lifecycle placed, confirmed, shipped,
    delivered, cancelled (1-5); NULL for anything else."""
    return F.array_position(F.array(*[F.lit(s) for s in ORDER_STATUSES]), col).cast("int")


# --- order state ------------------------------------------------------------

STATE_COLUMNS = ["order_id", "status", "user_id", "product_id", "amount", "city",
                 "last_event_ts", "first_event_ts", "events"]


@cache
def _latest_key() -> Column:
    """Which row of an order is its latest: latest event time, then latest
    ingestion, then the later lifecycle status; the remaining fields only
    make the choice deterministic."""
    tie_breaks = []
    for c in ("user_id", "product_id", "amount", "city"):
        tie_breaks += [F.col(c).isNotNull().alias(f"has_{c}"), F.col(c)]
    return F.struct(
        F.col("event_ts"), F.col("ingested_at").isNotNull().alias("has_ingested_at"), F.col("ingested_at"),
        status_rank(F.col("status")).alias("rank"), F.col("status"), *tie_breaks,
    )


def order_current_state(stg: DataFrame) -> DataFrame:
    """One row per order: its latest status and details, first and last event
    time, and the number of distinct (status, event_ts) events.

    ``max`` of a struct and the event counts are mergeable aggregates, so a
    busy order id is reduced per task before the shuffle."""
    events = stg.groupBy("order_id", "status", "event_ts").agg(F.max(_latest_key()).alias("_latest"))
    state = events.groupBy("order_id").agg(
        F.max("_latest").alias("_latest"),
        F.min("event_ts").alias("first_event_ts"),
        F.count(F.lit(1)).alias("events"),
    )
    return _state_columns(state)


def _state_columns(state: DataFrame) -> DataFrame:
    return state.select(
        "order_id",
        F.col("_latest.status").alias("status"),
        F.col("_latest.user_id").alias("user_id"),
        F.col("_latest.product_id").alias("product_id"),
        F.col("_latest.amount").alias("amount"),
        F.col("_latest.city").alias("city"),
        F.col("_latest.event_ts").alias("last_event_ts"),
        "first_event_ts",
        "events",
    )


def order_event_keys(stg: DataFrame) -> DataFrame:
    """Distinct (order_id, status, event_ts) events with the latest row of each."""
    return stg.groupBy("order_id", "status", "event_ts").agg(F.max(_latest_key()).alias("_latest"))


def merge_order_state(state_events: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert newly landed staged rows into the order-state event log.

    ``state_events`` is the stored ``order_event_keys`` table. New rows add or
    refresh their (order_id, status, event_ts) events; re-merging rows already
    seen changes nothing because events are keyed and their latest row is a
    maximum. Returns the new event log; ``state_from_events`` turns it into
    the order-state table."""
    incoming = order_event_keys(new_rows)
    both = state_events.unionByName(incoming)
    return both.groupBy("order_id", "status", "event_ts").agg(F.max("_latest").alias("_latest"))


def state_from_events(events: DataFrame) -> DataFrame:
    state = events.groupBy("order_id").agg(
        F.max("_latest").alias("_latest"),
        F.min("event_ts").alias("first_event_ts"),
        F.count(F.lit(1)).alias("events"),
    )
    return _state_columns(state)


def status_transitions(stg: DataFrame) -> DataFrame:
    """Counts of each status-to-status step along orders' event sequences.

    An order's events are its distinct (status, event_ts) pairs ordered by
    time, then lifecycle position; the first has a NULL from_status."""
    events = stg.select("order_id", "status", "event_ts").distinct().withColumn(
        "_rank", status_rank(F.col("status"))
    )
    stepped = previous_within_groups(
        events,
        ["order_id"],
        [F.col("event_ts"), F.col("_rank")],
        value="status",
        out_col="from_status",
    )
    return stepped.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def order_status_latency(stg: DataFrame) -> DataFrame:
    """How long orders spend between consecutive lifecycle events: per
    (from_status, to_status) step, the number of steps and the mean and
    longest time between the two events, in hours. Events are an order's
    distinct (status, event_ts) pairs in time and lifecycle order, as in
    ``status_transitions``; an order's first event starts no step."""
    events = (
        stg.select("order_id", "status", "event_ts").distinct()
        .withColumn("_rank", status_rank(F.col("status")))
        .withColumn("_event", F.struct("status", "event_ts"))
    )
    stepped = previous_within_groups(
        events, ["order_id"], [F.col("event_ts"), F.col("_rank")],
        value="_event", out_col="_previous",
    ).where(F.col("_previous").isNotNull())
    hours = (F.unix_micros("event_ts") - F.unix_micros(F.col("_previous.event_ts"))) / F.lit(3_600_000_000.0)
    return stepped.groupBy(F.col("_previous.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def order_status_latency_by_city(enriched: DataFrame) -> DataFrame:
    """The steps of ``order_status_latency`` per city and payment type, with their
    mean, longest and approximate 50th, 90th and 99th percentile of hours.

    A step belongs to the smallest city and payment type on its later event's rows."""
    events = (
        enriched.groupBy("order_id", "status", "event_ts")
        .agg(F.min("city").alias("city"), F.min("payment_type").alias("payment_type"))
        .withColumn("_rank", status_rank(F.col("status")))
        .withColumn("_event", F.struct("status", "event_ts"))
    )
    stepped = previous_within_groups(
        events, ["order_id"], [F.col("event_ts"), F.col("_rank")], value="_event", out_col="_previous"
    ).where(F.col("_previous").isNotNull())
    hours = (F.unix_micros("event_ts") - F.unix_micros(F.col("_previous.event_ts"))) / F.lit(3_600_000_000.0)
    groups = [F.col("_previous.status").alias("from_status"), F.col("status").alias("to_status"), "city", "payment_type"]
    measured = stepped.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
        F.percentile_approx(hours, [0.5, 0.9, 0.99], 10_000).alias("_p"),
    )
    return measured.select(
        "from_status", "to_status", "city", "payment_type", "steps", "mean_hours", "max_hours",
        *[F.col("_p")[i].alias(name) for i, name in enumerate(("p50_hours", "p90_hours", "p99_hours"))],
    )


def orders_with_references(stg: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each staged row with its product's catalog entry and its customer's first
    order date and number of orders; rows without a match keep nulls there."""
    products = catalog.select(
        "product_id", F.col("product_name").alias("catalog_name"), F.col("category").alias("catalog_category"),
        "list_price", "is_active",
    )
    customers = stg.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("order_date").alias("customer_since"), F.count_distinct("order_id").alias("customer_orders")
    )
    rows = stg.select("order_id", "user_id", "product_id", "event_ts", "ingested_at", "status", "amount")
    return rows.join(products, "product_id", "left").join(customers, "user_id", "left").select(
        *rows.columns, *products.columns[1:], *customers.columns[1:]
    )


def order_fulfilment_times(stg: DataFrame) -> DataFrame:
    """Per order with both a placed and a delivered event: the earliest of
    each, hours between them, and the smallest city among the placed rows at
    the placed time."""
    placed = F.col("status") == "placed"
    per_order = stg.where(F.col("status").isin("placed", "delivered")).groupBy("order_id").agg(
        F.min(F.when(placed, F.col("event_ts"))).alias("placed_at"),
        F.min(F.when(F.col("status") == "delivered", F.col("event_ts"))).alias("delivered_at"),
        F.min(F.when(placed, F.struct("event_ts", F.col("city").isNull().alias("no_city"), "city"))).alias(
            "_first_placed"
        ),
    )
    return per_order.where(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull()).select(
        "order_id",
        "placed_at",
        "delivered_at",
        ((F.unix_micros("delivered_at") - F.unix_micros("placed_at")) / F.lit(3_600_000_000.0)).alias(
            "hours_to_deliver"
        ),
        F.col("_first_placed.city").alias("city"),
    )


def same_day_repeat_orders(enriched: DataFrame) -> DataFrame:
    """Numbers each customer's distinct orders within a day by first event
    time and flags the second and later ones."""
    orders = (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "order_date", "order_id")
        .agg(F.min("event_ts").alias("first_event_ts"))
    )
    numbered = sequence_within_groups(
        orders,
        ["user_id", "order_date"],
        [F.col("first_event_ts"), F.col("order_id")],
        out_col="order_seq",
    )
    return numbered.select(
        "user_id", "order_date", "order_id", "first_event_ts", "order_seq",
        (F.col("order_seq") > 1).alias("is_same_day_repeat"),
    )


def order_segment_rank(minimal: DataFrame) -> DataFrame:
    """Segments each minimally staged order by amount and numbers each day's
    rows by amount, largest first (NULL amounts first), then order id and
    status."""
    segmented = add_order_segment(minimal, "amount_usd")
    ranked = sequence_within_groups(
        segmented,
        ["order_date"],
        [F.desc_nulls_first("amount_usd"), F.asc("order_id"), F.asc_nulls_first("status_clean")],
        out_col="daily_rank",
    )
    return ranked.select("order_id", "amount_usd", "status_clean", "order_segment", "order_date", "daily_rank")


# --- customer and trend views ------------------------------------------------


def customer_repeat_purchases(enriched: DataFrame) -> DataFrame:
    """Per customer over successful orders: orders, first and last order date,
    active days, revenue, and whether they ordered more than once."""
    return (
        enriched.where(F.col("is_successful") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_date").alias("active_days"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
        .withColumn("is_repeat_customer", F.col("orders") > 1)
    )


def payment_method_adoption(enriched: DataFrame) -> DataFrame:
    """Orders, successful revenue and share of the month's orders per payment
    type per month. The month's distinct orders come from a second small
    aggregate, joined on the month."""
    month = F.trunc("order_date", "month").alias("month")
    by_type = enriched.groupBy(month, "payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        sum_where(F.col("is_successful"), F.col("amount")).cast("decimal(20,2)").alias("revenue"),
    )
    by_month = enriched.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count_distinct("order_id").alias("_month_orders")
    )
    joined = by_type.join(by_month, "month", "left")
    return joined.select(
        "month", "payment_type", "orders", "revenue",
        (F.col("orders") * F.lit(100.0) / F.col("_month_orders")).alias("share_pct"),
    )


def city_growth(enriched: DataFrame) -> DataFrame:
    """Weekly orders and revenue per city over successful orders, with the
    previous week's revenue and the change against it."""
    weekly = (
        enriched.where("is_successful")
        .groupBy("city", F.date_trunc("week", "order_date").cast("date").alias("week_start"))
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )
    prev = weekly.select(
        F.col("city").alias("_pcity"),
        F.date_add("week_start", 7).alias("_pweek"),
        F.col("revenue").alias("prev_week_revenue"),
    )
    joined = weekly.join(
        prev, weekly["city"].eqNullSafe(prev["_pcity"]) & (weekly["week_start"] == prev["_pweek"]), "left"
    )
    return joined.select(
        "city", "week_start", "orders", "revenue", "prev_week_revenue",
        ((F.col("revenue") - F.col("prev_week_revenue")).cast("double") * 100
         / F.col("prev_week_revenue").cast("double")).alias("growth_pct"),
    )


def weekday_hour_orders(enriched: DataFrame) -> DataFrame:
    """Orders, rows, successful revenue and cancellations by weekday and hour."""
    return enriched.groupBy("day_of_week", "order_hour").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("rows"),
        sum_where(F.col("is_successful"), F.col("amount")).cast("decimal(20,2)").alias("revenue"),
        count_where(F.col("status") == "cancelled").alias("cancelled"),
    )


def customer_cohort_retention(enriched: DataFrame) -> DataFrame:
    """Monthly cohorts: customers grouped by the month of their first
    successful order, and for each later month how many of them ordered
    again, as a share of the cohort.

    Customer months are first reduced to one row per (customer, month), so
    even a very active customer contributes at most one row per month to
    the join with their cohort month and to the final count."""
    active = (
        enriched.where(F.col("is_successful") & F.col("user_id").isNotNull())
        .select("user_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(cohorts, "user_id").withColumn(
        "months_since_first", F.months_between("month", "cohort_month").cast("int")
    )
    counts = tagged.groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where("months_since_first = 0").select(
        "cohort_month", F.col("customers").alias("cohort_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "customers", "cohort_customers",
        (F.col("customers") * F.lit(100.0) / F.col("cohort_customers")).alias("retention_pct"),
    )


# Equivalent SQL (DuckDB dialect) over ``raw_orders``, used to test the
# analytics above against an independent engine.
_STG = f"({STG_ORDERS_SQL}) AS s"
_ENRICHED = f"({INT_ORDERS_ENRICHED_SQL}) AS e"
_RANK_SQL = "list_position(['placed', 'confirmed', 'shipped', 'delivered', 'cancelled'], status)"

ORDER_CURRENT_STATE_SQL = f"""
SELECT order_id, latest.status AS status, latest.user_id AS user_id, latest.product_id AS product_id,
       latest.amount AS amount, latest.city AS city, latest.event_ts AS last_event_ts,
       first_event_ts, events
FROM (
  SELECT order_id,
         max({{'event_ts': event_ts, 'hi': ingested_at IS NOT NULL, 'ingested_at': ingested_at,
               'rank': {_RANK_SQL}, 'status': status,
               'hu': user_id IS NOT NULL, 'user_id': user_id, 'hp': product_id IS NOT NULL,
               'product_id': product_id, 'ha': amount IS NOT NULL, 'amount': amount,
               'hc': city IS NOT NULL, 'city': city}}) AS latest,
         min(event_ts) AS first_event_ts,
         CAST(count(DISTINCT {{'s': status, 't': event_ts}}) AS BIGINT) AS events
  FROM {_STG} GROUP BY order_id) AS g
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM (
  SELECT order_id, status,
         lag(status) OVER (PARTITION BY order_id ORDER BY event_ts, {_RANK_SQL}) AS from_status
  FROM (SELECT DISTINCT order_id, status, event_ts FROM {_STG}) AS d) AS t
GROUP BY from_status, status
"""

ORDER_FULFILMENT_TIMES_SQL = f"""
SELECT p.order_id, p.placed_at, d.delivered_at,
       (epoch_us(d.delivered_at) - epoch_us(p.placed_at)) / 3600000000.0 AS hours_to_deliver,
       (SELECT min(city) FROM {_STG} WHERE s.order_id = p.order_id AND s.status = 'placed'
          AND s.event_ts = p.placed_at) AS city
FROM (SELECT order_id, min(event_ts) AS placed_at FROM {_STG} WHERE status = 'placed' GROUP BY order_id) AS p
JOIN (SELECT order_id, min(event_ts) AS delivered_at FROM {_STG} WHERE status = 'delivered' GROUP BY order_id) AS d
  ON p.order_id = d.order_id
"""

SAME_DAY_REPEAT_ORDERS_SQL = f"""
SELECT user_id, order_date, order_id, first_event_ts, order_seq, order_seq > 1 AS is_same_day_repeat
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, order_date ORDER BY first_event_ts, order_id) AS BIGINT)
           AS order_seq
  FROM (SELECT user_id, order_date, order_id, min(event_ts) AS first_event_ts FROM {_ENRICHED}
        WHERE user_id IS NOT NULL GROUP BY user_id, order_date, order_id) AS o) AS t
"""

ORDER_SEGMENT_RANK_SQL = f"""
SELECT order_id, amount_usd, status_clean,
       CASE WHEN amount_usd > 10000 THEN 'high_value' WHEN amount_usd > 1000 THEN 'medium_value'
            ELSE 'low_value' END AS order_segment,
       order_date,
       CAST(row_number() OVER (PARTITION BY order_date
            ORDER BY amount_usd DESC NULLS FIRST, order_id ASC, status_clean ASC NULLS FIRST) AS BIGINT) AS daily_rank
FROM ({STG_ORDERS_MINIMAL_SQL}) AS m
"""

CUSTOMER_REPEAT_PURCHASES_SQL = f"""
SELECT user_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, CAST(count(DISTINCT order_date) AS BIGINT) AS active_days,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT order_id) > 1 AS is_repeat_customer
FROM {_ENRICHED} WHERE is_successful AND user_id IS NOT NULL GROUP BY user_id
"""

PAYMENT_METHOD_ADOPTION_SQL = f"""
WITH e AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM {_ENRICHED}),
     m AS (SELECT month, count(DISTINCT order_id) AS month_orders FROM e GROUP BY month)
SELECT e.month, payment_type, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(amount) FILTER (WHERE is_successful), 0) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT order_id) * 100.0 / max(m.month_orders) AS share_pct
FROM e JOIN m ON e.month = m.month
GROUP BY e.month, payment_type
"""

CITY_GROWTH_SQL = f"""
WITH w AS (
  SELECT city, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
  FROM {_ENRICHED} WHERE is_successful GROUP BY 1, 2)
SELECT w.city, w.week_start, w.orders, w.revenue, p.revenue AS prev_week_revenue,
       CAST(w.revenue - p.revenue AS DOUBLE) * 100 / CAST(p.revenue AS DOUBLE) AS growth_pct
FROM w LEFT JOIN w AS p ON w.city IS NOT DISTINCT FROM p.city AND p.week_start = w.week_start - 7
"""

WEEKDAY_HOUR_ORDERS_SQL = f"""
SELECT day_of_week, order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(amount) FILTER (WHERE is_successful), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled
FROM {_ENRICHED} GROUP BY day_of_week, order_hour
"""


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM {_ENRICHED} WHERE is_successful AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
counts AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since_first,
         CAST(count(*) AS BIGINT) AS customers
  FROM active AS a JOIN cohorts AS c ON a.user_id = c.user_id GROUP BY 1, 2)
SELECT k.cohort_month, k.months_since_first, k.customers, z.customers AS cohort_customers,
       k.customers * 100.0 / z.customers AS retention_pct
FROM counts AS k JOIN counts AS z ON k.cohort_month = z.cohort_month AND z.months_since_first = 0
"""

ORDER_STATUS_LATENCY_SQL = f"""
SELECT from_status, status AS to_status, CAST(count(*) AS BIGINT) AS steps,
       avg((epoch_us(event_ts) - epoch_us(prev_ts)) / 3600000000.0) AS avg_hours,
       max((epoch_us(event_ts) - epoch_us(prev_ts)) / 3600000000.0) AS max_hours
FROM (
  SELECT order_id, status, event_ts,
         lag(status) OVER w AS from_status, lag(event_ts) OVER w AS prev_ts
  FROM (SELECT DISTINCT order_id, status, event_ts FROM {_STG}) AS d
  WINDOW w AS (PARTITION BY order_id ORDER BY event_ts, {_RANK_SQL})) AS t
WHERE prev_ts IS NOT NULL
GROUP BY from_status, status
"""

ORDERS_WITH_REFERENCES_SQL = f"""
WITH stg AS ({STG_ORDERS_SQL}),
customers AS (SELECT user_id, min(order_date) AS customer_since, count(DISTINCT order_id) AS customer_orders
              FROM stg WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT s.order_id, s.user_id, s.product_id, s.event_ts, s.ingested_at, s.status, s.amount,
       p.product_name AS catalog_name, p.category AS catalog_category, p.list_price, p.is_active,
       c.customer_since, c.customer_orders
FROM stg AS s LEFT JOIN product_catalog AS p ON s.product_id = p.product_id
LEFT JOIN customers AS c ON s.user_id = c.user_id
"""
