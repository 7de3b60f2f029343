"""Rebuilding the raw table from the topic, day by day, on small made-up topics."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from orderflow.operators import marts, messages
from orderflow.plans import backfill, jobs
from orderflow.schema import MESSAGE_SCHEMA, RAW_SCHEMA
from orderflow.sources.sinks import stored_days


def _record(offset: int, day: int, order_id: str | None, city: str = "Pune") -> tuple:
    body = {"order_id": order_id, "city": city, "amount": 10.0, "status": "placed", "event_ts": f"2024-01-{day:02}T10:00:00"}
    return (None, bytearray(json.dumps(body).encode()), "raw_orders", 0, offset, dt.datetime(2024, 1, day, 12), 0)


def test_a_day_is_replaced_and_others_stay(spark, tmp_path):
    raw, rejects = str(tmp_path / "raw"), str(tmp_path / "rejects")
    too_long = "x" * 51
    first = [_record(0, 1, "a"), _record(1, 1, "a"), _record(2, 1, "b", too_long), _record(3, 2, "a"), _record(4, 2, None), _record(5, 2, None), _record(6, 3, "c", too_long)]
    run = lambda rows, *days: {
        r.broker_date.day: (r.messages, r.rejected, r.landed)
        for r in backfill.backfill_raw_orders(spark.createDataFrame(rows, MESSAGE_SCHEMA), raw, rejects, *days).collect()
    }
    assert run(first) == {1: (3, 1, 1), 2: (3, 0, 2), 3: (1, 1, 0)}
    before = {r[0] for r in spark.read.parquet(raw).where("broker_date <> '2024-01-01'").select(F.input_file_name()).collect()}

    # The first day again, its long city mended and an order gone; the rest is left out by date.
    mended = [_record(0, 1, "a"), _record(2, 1, "b"), _record(7, 2, "new")]
    day = dt.date(2024, 1, 1)
    assert run(mended, day, day) == {1: (2, 0, 2)}
    stored = stored_days(spark, raw, RAW_SCHEMA)
    assert sorted((r.broker_date.day, r.order_id or "") for r in stored.collect()) == [(1, "a"), (1, "b"), (2, ""), (2, "a")]
    after = {r[0] for r in stored.where("broker_date <> '2024-01-01'").select(F.input_file_name()).collect()}
    assert after == before
    assert [r.broker_date.day for r in stored_days(spark, rejects, backfill.REJECT_SCHEMA).collect()] == [3]


def test_whole_chain_agrees_with_the_lineage_and_repeats(spark, odd_dir):
    report = {r.stage: tuple(r[1:]) for r in jobs.topic_to_marts(spark, odd_dir).collect()}
    assert len(report) == 8 and len({revenue for _, revenue, _ in report.values()} - {None}) == 1
    mart = {tuple(r) for r in spark.table("topic_marts.mart_daily_revenue").select(*marts.DAILY_REVENUE_KEYS, "gross_revenue").collect()}
    amounts = messages.decode_order_messages(spark.read.parquet(f"{odd_dir}/order_messages.parquet")).select("partition", "offset", "amount")
    traced = jobs.message_lineage(spark, odd_dir).where("outcome = 'counted'").join(amounts, ["partition", "offset"])
    sums = traced.groupBy(*marts.DAILY_REVENUE_KEYS).agg(F.sum("amount"))
    assert {tuple(r) for r in sums.collect()} == mart
    assert {r.stage: tuple(r[1:]) for r in jobs.topic_to_marts(spark, odd_dir).collect()} == report


def test_an_empty_topic_gives_empty_tables(spark, tmp_path):
    report = backfill.topic_to_marts(spark.createDataFrame([], MESSAGE_SCHEMA), str(tmp_path), "empty_marts").collect()
    assert len(report) == 8 and all(r.row_count == 0 for r in report)
