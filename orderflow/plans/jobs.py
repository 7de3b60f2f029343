"""Batch jobs over a data folder.

Every job takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` (``raw_orders``, ``order_messages``, ``product_catalog``) and
returns the result as a lazy DataFrame; nothing event-level is collected to
the driver. Clock parameters ("now", "today") default to the newest
``ingested_at`` in the raw table so that results are reproducible; they are
computed as scalar subqueries inside the plan.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import customers, marts, messages, metrics, orders, outlook, products, quality, staging, trends
from orderflow.operators.ranking import join_null_safe
from orderflow.plans import backfill, refresh
from orderflow.schema import RAW_COLUMNS, RAW_SCHEMA
from orderflow.session import ensure_utc, kept_dir, new_run_dir
from orderflow.sources.sinks import append_by_landing_date, append_raw_orders, publish_to_kafka, replace_table
from orderflow.sources.tables import (
    ORDER_TOPIC,
    read_landed,
    read_order_messages,
    read_order_stream,
    read_product_catalog,
    read_raw_orders,
    table_path,
)
from orderflow.streaming import ingest, live

LANE_BATCHES = 10  # a stream takes about a second to start, as long as one or two micro-batches


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_raw_orders(spark, source_dir)


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_order_messages(spark, source_dir)


def latest_ingestion(raw: DataFrame):
    """The newest ``ingested_at`` as a scalar-subquery Column, looked up in the newest
    day only if the table is divided by landing date."""
    if "ingest_date" in raw.columns:
        raw = raw.where(F.col("ingest_date") == raw.agg(F.max("ingest_date")).scalar())
    return raw.agg(F.max("ingested_at")).scalar()


# --- models -----------------------------------------------------------------


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_orders(_raw(spark, source_dir))


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.enriched_orders(_raw(spark, source_dir))


def rejected_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rows that staging drops to the table ``rejected_raw_orders``, each
    with its reason, and return them."""
    rejected = staging.rejected_raw_orders(_raw(spark, source_dir))
    return spark.read.parquet(replace_table(spark, rejected, refresh.MART_DATABASE, "rejected_raw_orders"))


def stg_orders_minimal(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_orders_minimal(_raw(spark, source_dir))


# --- marts ------------------------------------------------------------------


def mart_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_daily_revenue(staging.enriched_orders(_raw(spark, source_dir)))


def mart_order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_order_funnel(staging.enriched_orders(_raw(spark, source_dir)))


def mart_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_top_products(staging.enriched_orders(_raw(spark, source_dir)))


def revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_summary(mart_daily_revenue(spark, source_dir))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_rollup(staging.enriched_orders(_raw(spark, source_dir)))


def city_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return marts.city_daily_revenue(staging.enriched_orders(raw), latest_ingestion(raw))


def city_status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.city_status_share(staging.enriched_orders(_raw(spark, source_dir)))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_products_by_revenue(staging.enriched_orders(_raw(spark, source_dir)), k=100)


# --- operational metrics ----------------------------------------------------


def raw_table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.raw_table_stats(_raw(spark, source_dir))


def recent_ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return metrics.recent_ingest_counts(raw, latest_ingestion(raw))


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sort_status_breakdown(metrics.status_breakdown(_raw(spark, source_dir)))


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.top_cities(_raw(spark, source_dir), k=5)


def ingestion_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return metrics.ingestion_metrics(raw, latest_ingestion(raw))


def revenue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return metrics.revenue_kpis(staging.enriched_orders(raw), latest_ingestion(raw))


def ingest_batch_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.ingest_batch_sizes(_raw(spark, source_dir))


def null_count_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.null_count_alerts(_raw(spark, source_dir), threshold=1.0)


def ingest_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.ingest_latency_percentiles(_raw(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.approx_amount_quantiles(staging.stg_orders(_raw(spark, source_dir)))


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.approx_daily_unique_customers(staging.enriched_orders(_raw(spark, source_dir)))


def late_landed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.late_landed_revenue(staging.enriched_orders(_raw(spark, source_dir)))


def value_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.value_drift(_raw(spark, source_dir))


def revenue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.revenue_alerts(staging.enriched_orders(_raw(spark, source_dir)))


def data_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    decoded = messages.decode_order_messages(_messages(spark, source_dir))
    return metrics.data_profile(_raw(spark, source_dir), decoded)


# --- quality ----------------------------------------------------------------


def run_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 16 declared rules on the staging model and the three marts, each
    built from its own columns of the raw table."""
    stg = staging.stg_orders(_raw(spark, source_dir))
    enriched = staging.int_orders_enriched(stg)
    models = {
        "stg_orders": stg,
        "mart_daily_revenue": marts.mart_daily_revenue(enriched),
        "mart_top_products": marts.mart_top_products(enriched),
        "mart_order_funnel": marts.mart_order_funnel(enriched),
    }
    return quality.run_quality_tests(models)


def duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_order_ids(staging.stg_orders(_raw(spark, source_dir)))


def unaccepted_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unaccepted_status_values(_raw(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_violations(staging.stg_orders(_raw(spark, source_dir)))


def repeated_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_order_events(_raw(spark, source_dir))


def product_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_name_conflicts(staging.stg_orders(_raw(spark, source_dir)))


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.city_spelling_variants(_raw(spark, source_dir))


def order_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging.stg_orders(_raw(spark, source_dir))
    return quality.order_price_audit(stg, read_product_catalog(spark, source_dir))


# --- broker records ---------------------------------------------------------


def decode_order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.decode_order_messages(_messages(spark, source_dir))


def undecodable_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.undecodable_messages(_messages(spark, source_dir))


def message_key_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.message_key_mismatch(_messages(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.late_arrivals(_messages(spark, source_dir))


def stage_loss_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.stage_loss_breakdown(_messages(spark, source_dir))


def dedup_orders_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.dedup_orders_batch(_messages(spark, source_dir))


def message_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.message_schema_drift(_messages(spark, source_dir))


def message_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.message_lineage(_messages(spark, source_dir))


def backfill_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the raw table kept for ``source_dir`` from its whole topic; returns what
    each broker day brought."""
    kept = kept_dir(spark, "backfill", source_dir)
    return backfill.backfill_raw_orders(_messages(spark, source_dir), f"{kept}/raw_orders", f"{kept}/rejected_messages")


def topic_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the topic, rebuild views and marts from it, test them, and report each stage."""
    kept = kept_dir(spark, "topic_to_marts", source_dir)
    return backfill.topic_to_marts(_messages(spark, source_dir), kept)


def publish_order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every raw row as a broker record, and publish the records to the order
    topic if the session names its brokers in ``spark.orderflow.kafka.servers``."""
    records = messages.encode_order_messages(_raw(spark, source_dir))
    servers = spark.conf.get("spark.orderflow.kafka.servers", None)
    if servers:
        publish_to_kafka(records, servers, ORDER_TOPIC)
    return records


def conform_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode every message, land the rows that fit the raw table's limits and
    quarantine the rest; returns the quarantined rows with their reasons."""
    fits, rejects = messages.conform_raw_orders(messages.decode_order_messages(_messages(spark, source_dir)))
    run = new_run_dir(spark, "conform_raw_orders")
    stamped = fits.withColumn("ingested_at", F.current_timestamp()).select(*RAW_COLUMNS)
    append_raw_orders(stamped, f"{run}/raw_orders")
    rejects.write.mode("errorifexists").parquet(f"{run}/rejected_messages")
    return spark.read.parquet(f"{run}/rejected_messages").select("partition", "offset", "bad_columns")


# --- order analytics --------------------------------------------------------


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.status_transitions(staging.stg_orders(_raw(spark, source_dir)))


def order_status_latency_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_status_latency_by_city(staging.enriched_orders(_raw(spark, source_dir)))


def orders_with_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.orders_with_references(
        staging.stg_orders(_raw(spark, source_dir)), read_product_catalog(spark, source_dir)
    )


def order_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_fulfilment_times(staging.stg_orders(_raw(spark, source_dir)))


def same_day_repeat_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.same_day_repeat_orders(staging.enriched_orders(_raw(spark, source_dir)))


def order_segment_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_segment_rank(staging.stg_orders_minimal(_raw(spark, source_dir)))


def customer_repeat_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.customer_repeat_purchases(staging.enriched_orders(_raw(spark, source_dir)))


def payment_method_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.payment_method_adoption(staging.enriched_orders(_raw(spark, source_dir)))


def city_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.city_growth(staging.enriched_orders(_raw(spark, source_dir)))


def weekday_hour_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.weekday_hour_orders(staging.enriched_orders(_raw(spark, source_dir)))


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dated product names to the table ``dim_products`` and return them."""
    history = products.product_history(staging.stg_orders(_raw(spark, source_dir)))
    return spark.read.parquet(replace_table(spark, history, refresh.MART_DATABASE, "dim_products"))


# --- refresh and incremental merges -----------------------------------------


def refresh_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the two model views and replace the three marts; returns each
    model's row count after the run."""
    ensure_utc(spark)
    return refresh.refresh_models(spark, table_path(source_dir, "raw_orders"))


def export_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the marts for dashboards, each in its declared order; returns the manifest."""
    return refresh.export_marts(spark, _raw(spark, source_dir))


def partition_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lay the raw table out by landing date and return what each date holds."""
    target = f"{new_run_dir(spark, 'partition_raw_orders')}/raw_orders"
    append_by_landing_date(_raw(spark, source_dir).select(*RAW_COLUMNS), target)
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])
    return spark.read.schema(schema).parquet(target).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def mart_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the marts from ``source_dir``, then count every mart table."""
    refresh_models(spark, source_dir)
    return refresh.mart_row_counts(spark)


def incremental_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily revenue mart from rows landed up to a day before the
    newest ingestion, then merge the last day's rows into it."""
    return refresh.incremental_daily_revenue(spark, _raw(spark, source_dir))


def order_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the raw table into the order-state table kept for ``source_dir``: first
    the rows landed up to a day before the newest ingestion, then the last day's."""
    raw = _raw(spark, source_dir)
    earlier, later = refresh.split_by_landing(raw)
    table = f"order_state_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    refresh.upsert_order_state(spark, earlier, table=table)
    return refresh.upsert_order_state(spark, later, table=table)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active customers, from the days kept for ``source_dir``:
    rows landed up to a day before the newest ingestion are added first, then the rest."""
    earlier, later = refresh.split_by_landing(_raw(spark, source_dir))
    table = f"customer_days_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    refresh.add_customer_days(spark, earlier, table=table)
    return customers.active_customers(refresh.add_customer_days(spark, later, table=table))


# --- streaming ---------------------------------------------------------------


def _topic_files(source_dir: str) -> str:
    """The broker-record table of ``source_dir`` as a path a file stream can
    watch (a glob, so a single file works as well as a folder)."""
    path = table_path(source_dir, "order_messages")
    return path[:-1] + "[" + path[-1] + "]"


def _landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows a streaming job landed at ``path``; empty when the stream brought
    no rows, so nothing was written."""
    landed = read_landed(spark, path, schema)
    return spark.createDataFrame([], schema) if landed is None else landed


def _run_stream(start, spark: SparkSession, source_dir: str, job: str, batch_messages: int = 1000):
    """Run an ingest job over the topic, at most ``batch_messages`` per micro-batch.

    A file stream takes whole files, oldest first, so a topic dump is first dealt into
    files of that size by one task, in broker order; a Kafka stream limits and orders its
    batches itself and isn't copied."""
    run = new_run_dir(spark, job)
    ordered = _messages(spark, source_dir).repartition(1).sortWithinPartitions("timestamp", "partition", "offset")
    ordered.write.option("maxRecordsPerFile", batch_messages).parquet(f"{run}/topic")
    query = start(read_order_stream(spark, path=f"{run}/topic", max_per_trigger=1), run)
    query.awaitTermination()
    return run


def _run_ingest(spark: SparkSession, source_dir: str, job: str, batch_messages: int = 1000, **options) -> str:
    """Land the topic through streams side by side, at most ``batch_messages`` per micro-batch.

    Each topic partition is read by one stream, in broker order. There is one stream for
    every ``LANE_BATCHES`` micro-batches, but no more than topic partitions or, since streams
    often wait, twice the cores."""
    run = new_run_dir(spark, job)
    topic = _messages(spark, source_dir).withColumn("partition", F.coalesce("partition", F.lit(0)))
    sizes = dict(topic.groupBy("partition").count().collect())
    lanes = max(1, min(sum(sizes.values()) // (LANE_BATCHES * batch_messages), 2 * spark.sparkContext.defaultParallelism, len(sizes)))
    dealt = topic.withColumn("lane", F.pmod("partition", F.lit(lanes))).repartition(lanes, "lane")
    ordered = dealt.sortWithinPartitions("lane", "timestamp", "partition", "offset")
    ordered.write.option("maxRecordsPerFile", batch_messages).partitionBy("lane").parquet(f"{run}/topic")
    used = sorted({partition % lanes for partition in sizes})
    streams = [read_order_stream(spark, path=f"{run}/topic/lane={lane}", max_per_trigger=1) for lane in used]
    ledger = f"{run}/ledger" if options.pop("ledger", False) else None
    queries = ingest.ingest_in_lanes(streams, f"{run}/raw_orders", f"{run}/checkpoint", trigger=None, ledger=ledger, **options)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return run


def ingest_order_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the whole topic into a fresh raw table and return its rows."""
    run = _run_ingest(spark, source_dir, "ingest_order_stream")
    return _landed(spark, f"{run}/raw_orders", RAW_SCHEMA).select(*RAW_COLUMNS)


def ingest_batch_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the whole topic and return the lasting report of every micro-batch: the
    offsets it read from each topic partition, and the rows it landed."""
    run = _run_ingest(spark, source_dir, "ingest_batch_ledger", replay_safe=True, ledger=True)
    return _landed(spark, f"{run}/ledger", ingest.LEDGER_SCHEMA).select(*ingest.LEDGER_SCHEMA.names)


def replay_safe_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the whole topic writing each micro-batch under its batch id;
    returns the landed rows with ``batch_id``."""
    run = _run_ingest(spark, source_dir, "replay_safe_ingest", replay_safe=True)
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return _landed(spark, f"{run}/raw_orders", schema).select(*RAW_COLUMNS, "batch_id")


def dedup_across_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the topic dropping order ids repeated within the 10-minute
    event-time watermark and rows later than it."""
    run = _run_stream(
        lambda m, r: ingest.ingest_dedup_across_batches(m, f"{r}/raw_orders", f"{r}/checkpoint", trigger=None),
        spark, source_dir, "dedup_across_batches",
    )
    return _landed(spark, f"{run}/raw_orders", RAW_SCHEMA).select(*RAW_COLUMNS)


def _live(spark: SparkSession, source_dir: str, job: str, build, keys: list[str]) -> DataFrame:
    live.use_rocksdb_state(spark)
    ensure_utc(spark)
    run = new_run_dir(spark, job)
    aggregate = build(read_order_stream(spark, path=_topic_files(source_dir)))
    live.start_update_log(aggregate, keys, f"{run}/log", f"{run}/checkpoint", trigger=None).awaitTermination()
    return live.current_view(spark, f"{run}/log", keys, aggregate.schema)


def _live_with_distinct(spark: SparkSession, source_dir: str, job: str, rows, keys: list[str],
                        measures: list, distinct_name: str) -> DataFrame:
    """Run two streams over the topic: one keeps the additive measures per
    key (update log), the other the exact distinct order count per key
    (keyed deduplication); the result joins their current views."""
    live.use_rocksdb_state(spark)
    ensure_utc(spark)
    sums, ids = new_run_dir(spark, f"{job}_sums"), new_run_dir(spark, f"{job}_ids")
    topic = _topic_files(source_dir)
    aggregate = rows(read_order_stream(spark, path=topic)).groupBy(*keys).agg(*measures)
    tagged = rows(read_order_stream(spark, path=topic))
    running = [
        live.start_update_log(aggregate, keys, f"{sums}/log", f"{sums}/checkpoint", trigger=None),
        live.start_new_id_log(tagged, keys, "order_id", f"{ids}/log", f"{ids}/checkpoint", trigger=None),
    ]
    for query in running:
        query.awaitTermination()
    current = live.current_view(spark, f"{sums}/log", keys, aggregate.schema)
    distinct = live.distinct_view(spark, f"{ids}/log", keys, distinct_name, tagged.select(*keys).schema)
    joined = join_null_safe(current, distinct, keys, "left")
    return joined.withColumn(distinct_name, F.coalesce(F.col(distinct_name), F.lit(0).cast("bigint")))


def stream_event_counts_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running message and distinct-order counts per event-time minute."""
    counts = _live_with_distinct(
        spark, source_dir, "stream_event_counts_per_minute", live.minute_rows, live.MINUTE_KEYS,
        [F.count(F.lit(1)).alias("messages")], "orders",
    )
    return counts.select("window_start", "window_end", "messages", "orders")


def stream_status_city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running message counts per raw (status, city)."""
    return _live(spark, source_dir, "stream_status_city_counts", live.status_city_counts, ["status", "city"])


def stream_hourly_city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running distinct orders and revenue per event hour and city."""
    revenue = _live_with_distinct(
        spark, source_dir, "stream_hourly_city_revenue", live.hourly_city_rows, live.HOUR_CITY_KEYS,
        [F.sum("amount").cast("decimal(20,2)").alias("revenue")], "orders",
    )
    return revenue.select("window_start", "city", "orders", "revenue")


def stream_stalled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unfinished orders without a new event for more than 48 hours, and when they moved on."""
    events = _live(spark, source_dir, "stream_stalled_orders", live.order_events, live.EVENT_KEYS)
    return live.stalled_orders(events)


def stream_high_value_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    run = new_run_dir(spark, "stream_high_value_orders")
    alerts = live.high_value_orders(read_order_stream(spark, path=_topic_files(source_dir)))
    live.start_alerts(alerts, f"{run}/alerts", f"{run}/checkpoint", trigger=None).awaitTermination()
    return _landed(spark, f"{run}/alerts", alerts.schema)


# --- outlook -------------------------------------------------------------------


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day daily unit forecasts per product from its whole history."""
    return outlook.demand_forecast(staging.enriched_orders(_raw(spark, source_dir)))


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn risk per customer as of the latest order date."""
    return outlook.churn_risk(staging.enriched_orders(_raw(spark, source_dir)))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer will spend in the next 30 days, with a backtest."""
    return outlook.customer_lifetime_value(staging.enriched_orders(_raw(spark, source_dir)))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products with customers in common, and how far beyond chance."""
    return products.products_bought_together(staging.enriched_orders(_raw(spark, source_dir)))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-order cohorts and the share of each still ordering in later months."""
    return orders.customer_cohort_retention(staging.enriched_orders(_raw(spark, source_dir)))


def order_status_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps between consecutive order events with their mean and longest duration."""
    return orders.order_status_latency(staging.stg_orders(_raw(spark, source_dir)))
