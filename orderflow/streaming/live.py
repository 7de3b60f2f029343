"""Live aggregates over the order stream.

Each aggregate is a stateful streaming ``groupBy`` whose state lives in the
checkpoint, so counts carry across micro-batches and survive a restart. In
update mode every batch emits only the groups it changed; the writer stores
those rows under the batch id, and ``current_view`` reads the newest row per
group. Writing a batch twice (a replay) replaces it.

Batches are stored in segments of a fixed number. The last batch of a segment
folds it into a snapshot, together with the snapshot before it. A view reads the
latest snapshot and the one segment after it, so it opens and lists a bounded
number of batches however long the job has run.

Exact distinct counts (orders per window) run as a second stream: a keyed
``dropDuplicates`` on (key, order id) keeps one state entry per pair, and
each micro-batch stores how many new pairs each key gained; the distinct
count is the sum of those gains. No key's ids are ever gathered into one
state row.

No watermark is set on these aggregates: the result is over the whole
stream, so a message counts however late it arrives. For a long-running job,
pass ``watermark`` to bound the state to recent windows (late messages are
then dropped).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.text import title_case_words, trim_spaces
from orderflow.operators.messages import decode_order_messages
from orderflow.operators.orders import status_rank
from orderflow.operators.ranking import previous_within_groups
from orderflow.operators.staging import valid_order_predicate
from orderflow.sources.sinks import overwrite_batch
from orderflow.sources.tables import read_landed

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk,
    checkpointed incrementally) instead of executor memory. Applies to
    queries started afterwards with a fresh checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


MINUTE_KEYS = ["window_start", "window_end"]
HOUR_CITY_KEYS = ["window_start", "city"]
EVENT_KEYS = ["order_id", "status", "event_ts"]
SEGMENT_BATCHES = 100


def newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` of every group."""
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def summed_new_ids(log: DataFrame, keys: list[str]) -> DataFrame:
    return log.groupBy(*keys).agg(F.sum("_new_ids").alias("_new_ids"))


def write_log_batch(batch: DataFrame, target: str, batch_id: int, fold: Callable[[DataFrame], DataFrame],
                    segment_batches: int = SEGMENT_BATCHES) -> None:
    """Store one micro-batch in the live log at ``target``; the last one of a segment also
    stores the snapshot that ``fold`` makes of all rows so far.

    A snapshot gets a folder of its own and counts once ``finished`` names it, so readers
    never see half of one, and a replayed batch makes it anew. ``segment_batches`` must
    stay the same for the life of a log."""
    segment = batch_id // segment_batches
    overwrite_batch(batch.withColumn("segment", F.lit(segment)), f"{target}/batches", batch_id, within="segment")
    if (batch_id + 1) % segment_batches:
        return
    spark, folder = batch.sparkSession, f"{target}/snapshots/v-{uuid.uuid4().hex}"
    rows = read_log(spark, target, before=segment)
    if rows is not None:
        fold(rows).write.parquet(folder)
    finished = spark.createDataFrame([(segment, folder)], "segment bigint, folder string")
    finished.coalesce(1).write.mode("append").parquet(f"{target}/finished")


def read_log(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The latest snapshot of a live log and the rows stored since, or None if there are
    neither. ``before`` takes the latest snapshot of the segments before that one."""
    finished = read_landed(spark, f"{target}/finished")
    segment, folder = -1, None
    if finished is not None:
        if before is not None:
            finished = finished.where(F.col("segment") < before)
        segment, folder = finished.agg(F.coalesce(F.max("segment"), F.lit(-1)), F.max_by("folder", "segment")).first()
    snapshot = read_landed(spark, folder) if folder else None
    recent = read_landed(spark, f"{target}/batches/segment={segment + 1}")
    if snapshot is None or recent is None:
        return snapshot if recent is None else recent
    return snapshot.unionByName(recent, allowMissingColumns=True)


def minute_rows(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Decoded messages with an event time, tagged with their one-minute
    event-time window [start, start + 1 minute)."""
    decoded = decode_order_messages(messages, keep=()).where(F.col("event_ts").isNotNull())
    if watermark:
        decoded = decoded.withWatermark("event_ts", watermark)
    w = F.window("event_ts", "1 minute")
    return decoded.select(w.start.alias("window_start"), w.end.alias("window_end"), "order_id", "event_ts")


def hourly_city_rows(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Valid, non-cancelled decoded messages tagged with their event hour and
    normalised city."""
    decoded = decode_order_messages(messages, keep=())
    valid = decoded.where(valid_order_predicate() & (F.col("status") != "cancelled"))
    if watermark:
        valid = valid.withWatermark("event_ts", watermark)
    return valid.select(
        F.window("event_ts", "1 hour").start.alias("window_start"),
        title_case_words(trim_spaces(F.col("city"))).alias("city"),
        "order_id",
        "amount",
        "event_ts",
    )


def event_counts_per_minute(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Messages and distinct orders per one-minute event-time window, as one
    aggregate (the definition the streaming job maintains incrementally)."""
    return minute_rows(messages, watermark).groupBy(*MINUTE_KEYS).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("order_id").alias("orders")
    )


def distinct_pairs(rows: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """First occurrences of each (keys, id) pair with a non-NULL id. On a
    stream this is a keyed deduplication: one small state entry per pair,
    spread over state partitions by key, so no group's ids pile up in one
    state row."""
    return rows.where(F.col(id_col).isNotNull()).select(*keys, id_col).dropDuplicates([*keys, id_col])


def start_new_id_log(rows: DataFrame, keys: list[str], id_col: str, target: str, checkpoint: str,
                     trigger: str | None = "30 seconds", segment_batches: int = SEGMENT_BATCHES) -> StreamingQuery:
    """Maintain an exact running count of distinct ``id_col`` per ``keys``:
    every micro-batch counts its newly seen pairs per key and stores those
    counts under its batch id (replaced on replay). ``distinct_view`` sums
    them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_new_ids"))
        write_log_batch(new, target, batch_id, lambda log: summed_new_ids(log, keys), segment_batches)

    writer = distinct_pairs(rows, keys, id_col).writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def distinct_view(spark: SparkSession, target: str, keys: list[str], name: str,
                  key_schema: T.StructType | None = None) -> DataFrame:
    """Distinct ids per key from a ``start_new_id_log`` log; empty (with
    ``key_schema`` plus the count) when no batch has written yet."""
    log = read_log(spark, target)
    if log is None:
        fields = [*(key_schema.fields if key_schema else []), T.StructField(name, T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))
    return summed_new_ids(log, keys).withColumnRenamed("_new_ids", name)


def status_city_counts(messages: DataFrame) -> DataFrame:
    """Messages per (status, city) exactly as sent; undecodable messages
    count under (NULL, NULL)."""
    decoded = decode_order_messages(messages, keep=())
    return decoded.groupBy("status", "city").agg(F.count(F.lit(1)).alias("messages"))


def hourly_city_revenue(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Distinct orders and revenue per (event hour, normalised city) from
    valid, non-cancelled orders, as one aggregate (the definition the
    streaming job maintains incrementally)."""
    return hourly_city_rows(messages, watermark).groupBy(*HOUR_CITY_KEYS).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
    )


def high_value_orders(messages: DataFrame, threshold: int = 5000) -> DataFrame:
    """Valid orders with amount above ``threshold``, as they arrive."""
    decoded = decode_order_messages(messages, keep=("partition", "offset"))
    return decoded.where(valid_order_predicate() & (F.col("amount") > threshold)).select(
        "partition", "offset", "order_id", "user_id", "amount", "status",
        title_case_words(trim_spaces(F.col("city"))).alias("city"), "event_ts",
    )


def order_events(messages: DataFrame) -> DataFrame:
    """Every distinct event of valid orders, with the broker time of its latest message.

    All other messages share a group of nulls: they are no events, but they show how
    far the topic has come. On a stream this keeps one small state entry per event, so
    an order with very many events isn't gathered anywhere."""
    decoded = decode_order_messages(messages, keep=("timestamp",))
    keys = [F.when(valid_order_predicate(), F.col(c)).alias(c) for c in EVENT_KEYS]
    return decoded.select(*keys, "timestamp").groupBy(*EVENT_KEYS).agg(F.max("timestamp").alias("arrived_at"))


def stalled_orders(events: DataFrame, hours: int = 48) -> DataFrame:
    """Placed, confirmed or shipped orders that showed no new event for more than ``hours``.

    ``events`` are ``order_events`` or a view of their log. An order's last event is
    measured against the latest broker time in the topic, so a stall shows as soon as
    any message arrives after it fell due, and ``moved_on_at`` stays null until the
    order's next event. Events that arrive late correct or withdraw a stall."""
    clock = events.agg(F.max("arrived_at")).scalar()
    latest_first = [F.desc("event_ts"), status_rank(F.col("status")).desc()]
    real = events.where(F.col("order_id").isNotNull()).select(*EVENT_KEYS)
    followed = previous_within_groups(real, ["order_id"], latest_first, "event_ts", "moved_on_at")
    waited = F.unix_micros(F.coalesce("moved_on_at", clock)) - F.unix_micros("event_ts")
    stalled = followed.where(F.col("status").isin("placed", "confirmed", "shipped") & (waited > hours * 3_600_000_000))
    return stalled.select("order_id", "status", F.col("event_ts").alias("since"), "moved_on_at")


def start_update_log(aggregate: DataFrame, keys: list[str], target: str, checkpoint: str,
                     trigger: str | None = "30 seconds", segment_batches: int = SEGMENT_BATCHES) -> StreamingQuery:
    """Run a streaming aggregate over ``keys`` in update mode, storing each batch's
    changed groups under its batch id (replaced on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_log_batch(batch, target, batch_id, lambda log: newest_rows(log, keys), segment_batches)

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def current_view(spark: SparkSession, target: str, keys: list[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """The newest row of every group in an update log. Groups with NULL keys
    are groups too. Empty, with ``schema``, when no batch has written yet."""
    log = read_log(spark, target)
    if log is None:
        return spark.createDataFrame([], schema or T.StructType([]))
    return newest_rows(log, keys).drop("batch_id")


def start_alerts(alerts: DataFrame, target: str, checkpoint: str, trigger: str | None = "30 seconds") -> StreamingQuery:
    """Append alert rows to a Parquet sink; the file sink's commit log writes
    every row exactly once, also across restarts."""
    writer = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.outputMode("append").start()
