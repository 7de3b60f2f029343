"""Streaming ingest and live aggregates on small made-up topics, one file per
micro-batch, plus the live aggregates against their batch equivalents."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.operators import messages
from orderflow.operators.staging import valid_order_predicate
from orderflow.plans import jobs
from orderflow.schema import MESSAGE_SCHEMA
from orderflow.sources.tables import read_order_stream
from orderflow.streaming import live


def _msg(order_id, ts, offset, status="placed", amount=100.0):
    body = {"order_id": order_id, "user_id": "u", "product_id": "p", "product_name": "n", "category": "c",
            "quantity": 1, "unit_price": amount, "amount": amount, "status": status, "city": "x",
            "payment_method": "UPI", "event_ts": ts}
    key = order_id.encode() if order_id else None
    return (key, json.dumps(body).encode(), "raw_orders", 0, offset, dt.datetime(2024, 1, 1, 12, 0), 0)


def _topic(spark, batches) -> str:
    """Write each batch of made-up records as its own file, oldest first."""
    folder = tempfile.mkdtemp(prefix="topic-")
    for i, batch in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


# Made-up scenario: entries are order_id@event time, one list per micro-batch.
SCENARIO = [
    [("a", "2024-01-01T12:00:00"), ("a", "2024-01-01T12:00:00"), (None, "2024-01-01T12:00:00"),
     (None, "2024-01-01T12:01:00")],
    [("a", "2024-01-01T12:01:00"), ("b", "2024-01-01T12:30:00")],
    [("c", "2024-01-01T12:31:00")],
    [("late", "2024-01-01T11:00:00"), ("nots", None)],
    [("a", "2024-01-01T12:40:00")],
]


@pytest.fixture()
def scenario_topic(spark):
    offset = iter(range(100))
    batches = [[_msg(o, t, next(offset)) for o, t in batch] for batch in SCENARIO]
    return _topic(spark, batches)


def _files_stream(spark, folder):
    return read_order_stream(spark, path=f"{folder}/*/*.parquet", max_per_trigger=1)


def test_ingest_laws_on_topic(spark, sf_small):
    landed = jobs.ingest_order_stream(spark, sf_small)
    decoded = messages.decode_order_messages(spark.read.parquet(f"{sf_small}/order_messages.parquet"), keep=())
    fields = messages.EVENT_FIELDS + ["is_high_value"]
    assert landed.select(fields).exceptAll(decoded.select(fields)).count() == 0 or \
        landed.select(fields).subtract(decoded.select(fields)).count() == 0
    ids = {r[0] for r in decoded.select("order_id").distinct().collect()}
    assert {r[0] for r in landed.select("order_id").distinct().collect()} == ids
    carried = {r["order_id"]: r["n"] for r in decoded.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in landed.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).collect():
        assert r["n"] <= carried[r["order_id"]]


def test_ingest_takes_a_thousand_messages_at_a_time(spark):
    folder = tempfile.mkdtemp(prefix="long-topic-")
    records = [_msg(f"o{i}", "2024-01-01T12:00:00", i) for i in range(2500)]
    spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/order_messages.parquet")
    batches = jobs.replay_safe_ingest(spark, folder).groupBy("batch_id").count().collect()
    assert len(batches) == 3 and max(r["count"] for r in batches) == 1000


def test_empty_topic_gives_empty_results(spark):
    folder = tempfile.mkdtemp(prefix="empty-topic-")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/order_messages.parquet")
    for name, columns in [
        ("ingest_order_stream", 14),
        ("replay_safe_ingest", 15),
        ("stream_status_city_counts", 3),
        ("stream_event_counts_per_minute", 4),
        ("stream_high_value_orders", 8),
    ]:
        df = getattr(jobs, name)(spark, folder)
        assert df.count() == 0 and len(df.columns) == columns, name


def _same(a, b):
    assert a.exceptAll(b.select(a.columns)).count() == 0
    assert b.select(a.columns).exceptAll(a).count() == 0


def test_live_aggregates_equal_batch(spark, sf_small):
    static = spark.read.parquet(f"{sf_small}/order_messages.parquet")
    _same(jobs.stream_status_city_counts(spark, sf_small), live.status_city_counts(static))
    _same(jobs.stream_event_counts_per_minute(spark, sf_small), live.event_counts_per_minute(static))
    _same(jobs.stream_hourly_city_revenue(spark, sf_small), live.hourly_city_revenue(static))
    _same(jobs.stream_high_value_orders(spark, sf_small), live.high_value_orders(static))
    total = sum(r["messages"] for r in jobs.stream_status_city_counts(spark, sf_small).collect())
    assert total == static.count()


def test_recent_counts_open_the_latest_landing_dates_only(spark, odd_dir, tmp_path):
    from orderflow.operators import metrics
    from orderflow.sources.sinks import append_by_landing_date

    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    append_by_landing_date(raw, str(tmp_path / "raw"))
    dated = spark.read.parquet(str(tmp_path / "raw"))
    counts = metrics.recent_ingest_counts(dated, jobs.latest_ingestion(dated))
    assert counts.collect() == metrics.recent_ingest_counts(raw, jobs.latest_ingestion(raw)).collect()
    plan = counts._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert any("ingest_date" in line and ">=" in line for line in scans)


def test_ledger_covers_every_message_once(spark, sf_tiny):
    reports = sorted(jobs.ingest_batch_ledger(spark, sf_tiny).collect(), key=lambda r: r.batch_id)
    offsets: dict = {}
    for r in spark.read.parquet(f"{sf_tiny}/order_messages.parquet").select("partition", "offset").collect():
        offsets.setdefault(r[0], []).append(r[1])
    reached: dict = {}
    for r in reports:
        assert r.first_offset > reached.get(r.partition, -1)
        reached[r.partition] = r.last_offset
        assert r.messages == sum(r.first_offset <= o <= r.last_offset for o in offsets[r.partition])
    assert sum(r.messages for r in reports) == sum(map(len, offsets.values()))


def test_live_views_read_a_snapshot_and_the_batches_since(spark):
    # Made-up topic: seven micro-batches, the last of which arrives after a restart.
    offset = iter(range(100))
    batches = [[_msg(o, f"2024-01-01T12:0{i % 3}:30", next(offset)) for o in ("a", f"b{i}", None)] for i in range(6)]
    folder = _topic(spark, batches)
    out = tempfile.mkdtemp(prefix="live-")

    def run() -> None:
        rows = live.minute_rows(_files_stream(spark, folder))
        counts = rows.groupBy(*live.MINUTE_KEYS).agg(F.count(F.lit(1)).alias("messages"))
        live.start_update_log(counts, live.MINUTE_KEYS, f"{out}/counts", f"{out}/ck1", None, segment_batches=3).awaitTermination()
        live.start_new_id_log(rows, live.MINUTE_KEYS, "order_id", f"{out}/ids", f"{out}/ck2", None, segment_batches=3).awaitTermination()

    def check() -> None:
        expected = live.event_counts_per_minute(spark.read.parquet(f"{folder}/*"))
        counts = live.current_view(spark, f"{out}/counts", live.MINUTE_KEYS)
        _same(counts, expected.drop("orders"))
        _same(live.distinct_view(spark, f"{out}/ids", live.MINUTE_KEYS, "orders"), expected.drop("messages"))
        read = counts.inputFiles()
        assert any("/snapshots/" in f for f in read)
        assert not any("segment=0" in f or "segment=1" in f for f in read)

    run()
    check()
    # The commit of the batch that made the last snapshot is lost, so it is replayed.
    for ck in ("ck1", "ck2"):
        for name in ("5", ".5.crc"):
            os.remove(f"{out}/{ck}/commits/{name}")
    late = os.path.join(folder, "part-900")
    spark.createDataFrame([_msg("z", "2024-01-01T12:01:40", 50)], MESSAGE_SCHEMA).coalesce(1).write.parquet(late)
    run()
    check()


def _stalls(rows, clock) -> set:
    """Stalled orders by a plain walk along each order's events."""
    rank = ["placed", "confirmed", "shipped", "delivered", "cancelled"]
    found, events = set(), sorted({(r.order_id, r.event_ts, rank.index(r.status)) for r in rows})
    for (order, since, at), after in zip(events, [*events[1:], (None, None, None)]):
        moved = after[1] if after[0] == order else None
        if at < 3 and (moved or clock) - since > dt.timedelta(hours=48):
            found.add((order, rank[at], since, moved))
    return found


def test_stalls_show_when_due_and_are_withdrawn_by_late_events(spark):
    # Made-up topic; broker records are stamped 2024-01-01 12:00.
    folder = _topic(spark, [
        [_msg("quiet", "2023-12-30T11:59:59", 0), _msg("edge", "2023-12-30T12:00:00", 1)],
        [_msg("slow", "2023-12-20T00:00:00", 2), _msg("slow", "2023-12-25T00:00:00", 3, "delivered")],
        [_msg("slow", "2023-12-20T00:00:00", 4), _msg("free", "2023-12-01T00:00:00", 5, amount=0.0)],
    ])
    out = tempfile.mkdtemp(prefix="stalled-")

    def run() -> set:
        live.start_update_log(live.order_events(_files_stream(spark, folder)), live.EVENT_KEYS, f"{out}/log", f"{out}/ck", None).awaitTermination()
        return {(r.order_id, r.since.day, r.moved_on_at and r.moved_on_at.day) for r in live.stalled_orders(live.current_view(spark, f"{out}/log", live.EVENT_KEYS)).collect()}

    assert run() == {("quiet", 30, None), ("slow", 20, 25)}
    late = [_msg("slow", "2023-12-21T12:00:00", 6, "confirmed"), _msg("quiet", "2023-12-31T00:00:00", 7, "shipped")]
    spark.createDataFrame(late, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "part-900"))
    # A body that can't be decoded, an hour later: only the clock moves.
    spark.createDataFrame([(None, b"{", "raw_orders", 0, 8, dt.datetime(2024, 1, 1, 13), 0)], MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "part-901"))
    assert run() == {("edge", 30, None), ("slow", 21, 25)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stalled_orders_equal_a_plain_walk(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    topic = spark.read.parquet(f"{source}/order_messages.parquet")
    rows = messages.decode_order_messages(topic, keep=()).where(valid_order_predicate()).collect()
    clock = topic.agg(F.max("timestamp")).first()[0]
    found = [tuple(r) for r in jobs.stream_stalled_orders(spark, source).collect()]
    assert len(found) == len(set(found)) and set(found) == _stalls(rows, clock)
