"""Row-level models over the raw order table.

``stg_orders`` keeps valid rows and cleans their text; ``int_orders_enriched``
adds business attributes. Both are narrow projections and filters: they add
no shuffle, so Catalyst fuses them into the scan stage of whatever consumes
them and pushes their filters into the Parquet reader.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import title_case_words, trim_spaces
from orderflow.functions.times import day_name_padded
from orderflow.schema import (
    ORDER_STATUSES,
    PAYMENT_TYPES,
    RAW_COLUMNS,
    TOP_VALUE_BUCKET,
    VALUE_BUCKETS,
)

STAGED_COLUMNS = RAW_COLUMNS + ["order_date", "order_hour"]

ENRICHED_COLUMNS = [
    "order_id", "user_id", "product_id", "product_name", "category", "quantity",
    "unit_price", "amount", "status", "city", "payment_method", "event_ts",
    "order_date", "order_hour", "is_high_value", "ingested_at",
    "value_bucket", "payment_type", "is_successful", "day_of_week",
]

# Column expressions are immutable and not tied to a DataFrame, so the
# builders below are evaluated once per process and reused by every plan.


@cache
def valid_order_predicate() -> Column:
    """A row is valid when it has an order id and an event time, a positive
    amount, and a stored status that is exactly one of the five lifecycle
    values. The status is tested before any cleaning, so ' placed' and
    'Placed' are not valid."""
    return (
        F.col("order_id").isNotNull()
        & F.col("event_ts").isNotNull()
        & (F.col("amount") > 0)
        & F.col("status").isin(ORDER_STATUSES)
    )



@cache
def cleaned_text_columns() -> dict[str, Column]:
    """Trimmed names and categories; trimmed, lower-cased status and payment
    method; trimmed city with each of its words capitalised."""
    return {
        "product_name": trim_spaces(F.col("product_name")),
        "category": trim_spaces(F.col("category")),
        "status": F.lower(trim_spaces(F.col("status"))),
        "city": title_case_words(trim_spaces(F.col("city"))),
        "payment_method": F.lower(trim_spaces(F.col("payment_method"))),
    }


@cache
def date_part_columns(ts: str = "event_ts") -> dict[str, Column]:
    """UTC calendar date and hour (0-23) of the event."""
    return {"order_date": F.to_date(ts), "order_hour": F.hour(ts)}




def stg_orders(raw: DataFrame) -> DataFrame:
    """Staging model: valid raw rows, cleaned, with order date and hour.

    One output row per kept input row; repeated rows are kept. Built as one
    filter and one projection, so the plan stays a single scan stage."""
    return raw.where(valid_order_predicate()).select(*_staged_projection())


@cache
def _staged_projection() -> tuple[Column, ...]:
    derived = {**cleaned_text_columns(), **date_part_columns()}
    return tuple(derived.get(c, F.col(c)).alias(c) for c in STAGED_COLUMNS)


@cache
def rejection_reason() -> Column:
    """The first staging check a raw row fails, or NULL if it passes."""
    return (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("event_ts").isNull(), "null_event_ts")
        .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "amount_not_positive")
        .when(~F.coalesce(F.col("status").isin(ORDER_STATUSES), F.lit(False)), "status_not_accepted")
    )


def rejected_raw_orders(raw: DataFrame) -> DataFrame:
    """Raw rows the staging model drops, each with the first reason it fails.

    Together with ``stg_orders`` this partitions the raw table."""
    return raw.select(*RAW_COLUMNS, rejection_reason().alias("reason")).where("reason IS NOT NULL")


@cache
def value_bucket() -> Column:
    """Below 500 low, below 2000 mid, below 6000 high, otherwise premium."""
    bucket = None
    for bound, name in VALUE_BUCKETS:
        cond = F.col("amount") < bound
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    return bucket.otherwise(TOP_VALUE_BUCKET)


@cache
def payment_type() -> Column:
    """The payment type of the cleaned payment method, exact match; anything
    else, NULL included, is other."""
    mapping = None
    for method, kind in PAYMENT_TYPES.items():
        cond = F.col("payment_method") == method
        mapping = F.when(cond, kind) if mapping is None else mapping.when(cond, kind)
    return mapping.otherwise("other")


@cache
def is_successful() -> Column:
    """Every status but cancelled counts as a successful order; never NULL."""
    return F.coalesce(F.col("status") != "cancelled", F.lit(False))


@cache
def enrichment_columns() -> dict[str, Column]:
    return {
        "value_bucket": value_bucket(),
        "payment_type": payment_type(),
        "is_successful": is_successful(),
        "day_of_week": day_name_padded(F.col("event_ts")),
    }






def int_orders_enriched(stg: DataFrame) -> DataFrame:
    """Enriched model: staged rows plus value bucket, payment type, success
    flag and weekday name; one output row per staged row, one projection."""
    return stg.select(*_enriched_projection())


@cache
def _enriched_projection() -> tuple[Column, ...]:
    derived = enrichment_columns()
    return tuple(derived.get(c, F.col(c)).alias(c) for c in ENRICHED_COLUMNS)


def enriched_orders(raw: DataFrame) -> DataFrame:
    """Shorthand for ``int_orders_enriched(stg_orders(raw))``."""
    return int_orders_enriched(stg_orders(raw))


def successful_orders(enriched: DataFrame) -> DataFrame:
    return enriched.where("is_successful")


def stg_orders_minimal(raw: DataFrame) -> DataFrame:
    """A minimal staging: rows with an order id, status upper-cased (not
    trimmed), the amount, and the date the row was ingested."""
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.upper("status").alias("status_clean"),
        F.col("amount").alias("amount_usd"),
        F.to_date("ingested_at").alias("order_date"),
    )


def add_order_segment(df: DataFrame, amount: str = "amount_usd") -> DataFrame:
    """Above 10000 high_value, above 1000 medium_value, otherwise (NULL
    included) low_value."""
    return df.withColumn(
        "order_segment",
        F.when(F.col(amount) > 10000, "high_value")
        .when(F.col(amount) > 1000, "medium_value")
        .otherwise("low_value"),
    )


# Equivalent SQL (DuckDB dialect) over a ``raw_orders`` view, used to test the
# models above against an independent engine.
TITLE_CASE_CITY_SQL = (
    "array_to_string(list_transform("
    "regexp_extract_all(trim(city, ' '), '([\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+)'), "
    "lambda x: CASE WHEN regexp_matches(x, '^[\\p{L}\\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
)

STG_ORDERS_SQL = f"""
SELECT order_id, user_id, product_id,
       trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category,
       quantity, unit_price, amount,
       lower(trim(status, ' ')) AS status,
       CASE WHEN city IS NOT NULL THEN {TITLE_CASE_CITY_SQL} END AS city,
       lower(trim(payment_method, ' ')) AS payment_method,
       event_ts, is_high_value, ingested_at,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
       CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS order_hour
FROM raw_orders
WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND amount > 0
  AND status IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled')
"""

INT_ORDERS_ENRICHED_SQL = f"""
SELECT order_id, user_id, product_id, product_name, category, quantity, unit_price, amount,
       status, city, payment_method, event_ts, order_date, order_hour, is_high_value, ingested_at,
       CASE WHEN amount < 500 THEN 'low' WHEN amount < 2000 THEN 'mid'
            WHEN amount < 6000 THEN 'high' ELSE 'premium' END AS value_bucket,
       CASE WHEN payment_method IN ('upi', 'net banking') THEN 'digital'
            WHEN payment_method IN ('credit card', 'debit card') THEN 'card'
            WHEN payment_method = 'cod' THEN 'cash_on_delivery' ELSE 'other' END AS payment_type,
       coalesce(status <> 'cancelled', false) AS is_successful,
       rpad(dayname(event_ts AT TIME ZONE 'UTC'), 9, ' ') AS day_of_week
FROM ({STG_ORDERS_SQL}) AS stg
"""

REJECTED_RAW_ORDERS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN order_id IS NULL THEN 'null_order_id'
                 WHEN event_ts IS NULL THEN 'null_event_ts'
                 WHEN NOT coalesce(amount > 0, false) THEN 'amount_not_positive'
                 WHEN NOT coalesce(status IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled'), false)
                   THEN 'status_not_accepted' END AS reason
  FROM raw_orders) AS t
WHERE reason IS NOT NULL
"""

STG_ORDERS_MINIMAL_SQL = """
SELECT order_id, upper(status) AS status_clean, amount AS amount_usd,
       CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS order_date
FROM raw_orders WHERE order_id IS NOT NULL
"""

# The two models as Spark SQL, for views that stay current as raw rows land.
STG_ORDERS_VIEW = r"""
SELECT order_id, user_id, product_id, trim(product_name) AS product_name, trim(category) AS category,
       quantity, unit_price, amount, lower(trim(status)) AS status,
       array_join(transform(
         regexp_extract_all(trim(city), r'([\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+)', 1),
         word -> concat(upper(left(word, 1)), lower(substring(word, 2)))), '') AS city,
       lower(trim(payment_method)) AS payment_method, event_ts, is_high_value, ingested_at,
       to_date(event_ts) AS order_date, hour(event_ts) AS order_hour
FROM {raw}
WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND amount > 0
  AND status IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled')
"""

INT_ORDERS_ENRICHED_VIEW = """
SELECT order_id, user_id, product_id, product_name, category, quantity, unit_price, amount,
       status, city, payment_method, event_ts, order_date, order_hour, is_high_value, ingested_at,
       CASE WHEN amount < 500 THEN 'low' WHEN amount < 2000 THEN 'mid'
            WHEN amount < 6000 THEN 'high' ELSE 'premium' END AS value_bucket,
       CASE WHEN payment_method IN ('upi', 'net banking') THEN 'digital'
            WHEN payment_method IN ('credit card', 'debit card') THEN 'card'
            WHEN payment_method = 'cod' THEN 'cash_on_delivery' ELSE 'other' END AS payment_type,
       status <> 'cancelled' AS is_successful,
       rpad(date_format(event_ts, 'EEEE'), 9, ' ') AS day_of_week
FROM stg_orders
"""
