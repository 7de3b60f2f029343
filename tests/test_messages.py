"""Decoding of broker records, checked row by row against a plain-Python
decoder, plus the laws tying the message queries together."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from orderflow.operators import messages
from orderflow.plans import jobs
from orderflow.schema import COLUMN_LIMITS, MESSAGE_SCHEMA, ORDER_STATUSES


def _records(source: str):
    return duckdb.sql(
        f"SELECT \"partition\", \"offset\", key, value, \"timestamp\" FROM '{source}/order_messages.parquet'"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    expected = {(p, o): brute.decode(v) for p, o, _k, v, _t in _records(source)}
    got = jobs.decode_order_messages(spark, source).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected[(row["partition"], row["offset"])]
        for field in brute.FIELDS:
            assert row[field] == want[field], (row["partition"], row["offset"], field)
        amount = want["amount"]
        assert row["is_high_value"] == (None if amount is None else amount > 5000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_undecodable_and_key_mismatch(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    recs = _records(source)
    empty = {(p, o) for p, o, _k, v, _t in recs if all(x is None for x in brute.decode(v).values())}
    got = {(r["partition"], r["offset"]) for r in jobs.undecodable_messages(spark, source).collect()}
    assert got == empty
    mismatch = set()
    for p, o, k, v, _t in recs:
        oid = brute.decode(v)["order_id"]
        if oid is not None and (k is None or bytes(k).decode("utf-8", "replace") != oid):
            mismatch.add((p, o))
    got = {(r["partition"], r["offset"]) for r in jobs.message_key_mismatch(spark, source).collect()}
    assert got == mismatch


def test_late_arrivals_match_plain_python(spark, sf_small):
    late = set()
    for p, o, _k, v, ts in _records(sf_small):
        ev = brute.decode(v)["event_ts"]
        broker = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if ev is not None and (broker - ev) > dt.timedelta(seconds=600):
            late.add((p, o))
    got = {(r["partition"], r["offset"]) for r in jobs.late_arrivals(spark, sf_small).collect()}
    assert got == late


def test_stage_outcomes_cover_every_message(spark, odd_dir):
    total = spark.read.parquet(f"{odd_dir}/order_messages.parquet").count()
    outcomes = {r["outcome"]: r["messages"] for r in jobs.stage_loss_breakdown(spark, odd_dir).collect()}
    assert sum(outcomes.values()) == total
    assert set(outcomes) <= {"null_value", "undecodable", "over_length", "invalid", "valid"}


def test_conform_law_and_reasons(spark, sf_small):
    decoded = jobs.decode_order_messages(spark, sf_small)
    fits, rejects = messages.conform_raw_orders(decoded)
    assert fits.count() + rejects.count() == decoded.count()
    for row in rejects.collect():
        for col in row["bad_columns"]:
            assert len(row[col]) > messages.COLUMN_LIMITS[col]
        assert row["bad_columns"] == sorted(row["bad_columns"])
    assert jobs.conform_raw_orders(spark, sf_small).count() == rejects.count()


def test_encode_then_decode_is_identity(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    encoded = messages.encode_order_messages(raw)
    decoded = messages.decode_order_messages(encoded, keep=("key",))
    fields = messages.EVENT_FIELDS
    back = decoded.select(*fields)
    original = raw.select(*fields)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
    keys = decoded.where(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("k"), "order_id")
    assert keys.where(F.col("k") != F.col("order_id")).count() == 0


def test_dedup_orders_batch_picks_the_preferred_message(spark, sf_small):
    best: dict = {}
    for p, o, _k, v, ts in _records(sf_small):
        d = brute.decode(v)
        broker = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        rank = (d["event_ts"] is None, d["event_ts"] or dt.datetime.min, broker, p, o)
        if d["order_id"] not in best or rank < best[d["order_id"]][0]:
            best[d["order_id"]] = (rank, p, o)
    got = {r["order_id"]: (r["partition"], r["offset"]) for r in jobs.dedup_orders_batch(spark, sf_small).collect()}
    assert got == {k: (v[1], v[2]) for k, v in best.items()}


def test_decode_edge_cases(spark):
    # Made-up message bodies covering malformed input.
    bodies = [
        '{"order_id": "a", "quantity": "2", "amount": 5000.005, "event_ts": "2024-01-01T01:00:00+05:30"}',
        '{"order_id": "b", "quantity": 2.5, "amount": 5000.004, "event_ts": "junk"}',
        '{"order_id": "c", "amount": NaN, "event_ts": "2024-01-01"}',
        '{"order_id": "d", "amount": 100000000, "event_ts": "10:11:12"}',
        "[1, 2, 3]",
        "not json",
        "{'order_id': 'x'}",
        '{"order_id": "x"} junk',
        '{"order_id": "x"} {"order_id": "y"}',
        '{"order_id": "x"}, {"order_id": "y"}',
        "",
        None,
    ]
    df = spark.createDataFrame([(b.encode() if b is not None else None,) for b in bodies], "value binary")
    rows = messages.decode_order_messages(df, keep=()).collect()
    assert rows[0]["quantity"] is None and rows[0]["amount"] == Decimal("5000.01") and rows[0]["is_high_value"]
    assert rows[0]["event_ts"] == dt.datetime(2023, 12, 31, 19, 30)
    assert rows[1]["amount"] == Decimal("5000.00") and rows[1]["is_high_value"] is False
    assert rows[1]["event_ts"] is None and rows[1]["quantity"] is None
    assert rows[2]["amount"] is None and rows[2]["event_ts"] == dt.datetime(2024, 1, 1)
    assert rows[3]["amount"] is None and rows[3]["event_ts"] is None
    for r in rows[4:]:
        assert all(r[f] is None for f in messages.EVENT_FIELDS)


# Made-up bodies: what follows or precedes an object makes a body unusable as a whole.
@pytest.mark.parametrize("body, order_id", [
    ('{"order_id":"x"}', "x"),
    ('{"order_id":"x","tags":["a"]}', "x"),
    ('{"order_id":"x","order_id":"y"}', "y"),
    ('{"order_id":12}', "12"),
    ('{"order_id":"x"}]', None),
    ('{"order_id":"x"}] }', None),
    ('{"order_id":"x"}], "c":[{}', None),
    ('{"order_id":"x"}}', None),
    ('{"order_id":"x"},{"order_id":"y"}', None),
    ('[{"order_id":"x"}]', None),
    ("{'order_id':'x'}", None),
])
def test_only_one_whole_object_decodes(spark, body, order_id):
    df = spark.createDataFrame([(0, 0, bytearray(body.encode()))], "partition int, offset long, value binary")
    assert messages.decode_order_messages(df).first().order_id == order_id


def test_schema_drift_counts_every_member(spark, odd_dir):
    bodies, seen = [], {name: [] for name in brute.FIELDS}
    for _p, _o, _k, value, ts in _records(odd_dir):
        try:
            body = json.loads(bytes(value).decode())
        except (TypeError, ValueError):
            continue
        if isinstance(body, dict):
            bodies.append(body)
            for name, member in body.items():
                seen.setdefault(name, []).append((member, brute.decode(value).get(name), ts))
    want = {}
    for name, found in seen.items():
        unusable = sum(m is not None and d is None for m, d, _ in found) if name in brute.FIELDS else None
        times = [ts.astimezone(dt.timezone.utc).replace(tzinfo=None) for *_, ts in found]
        want[name] = (name in brute.FIELDS, len(found), len(bodies) - len(found), sum(m is None for m, *_ in found), unusable,
                      min(times, default=None), max(times, default=None))
    assert {r[0]: tuple(r[1:]) for r in jobs.message_schema_drift(spark, odd_dir).collect()} == want


def test_schema_drift_without_messages(spark):
    rows = messages.message_schema_drift(spark.createDataFrame([], MESSAGE_SCHEMA)).collect()
    assert {r.field for r in rows} == set(brute.FIELDS)
    assert all((r.present, r.missing, r.first_seen) == (0, 0, None) for r in rows)


def test_lineage_follows_every_message(spark, odd_dir):
    records = [(p, o, brute.decode(v), v, ts.astimezone(dt.timezone.utc).replace(tzinfo=None)) for p, o, _k, v, ts in _records(odd_dir)]
    long = lambda d: any(d[c] is not None and len(d[c]) > limit for c, limit in COLUMN_LIMITS.items())
    preference = lambda p, o, d, ts: (d["event_ts"] is None, d["event_ts"] or ts, ts, p, o)
    best: dict = {}
    for p, o, d, _v, ts in records:
        if d["order_id"] is not None and not long(d):
            key = (ts.date(), d["order_id"])
            best[key] = min(best.get(key, preference(p, o, d, ts)), preference(p, o, d, ts))
    want = {}
    for p, o, d, value, ts in records:
        valid = d["order_id"] is not None and d["event_ts"] is not None and (d["amount"] or 0) > 0 and d["status"] in ORDER_STATUSES
        want[p, o] = (
            "null_value" if value is None
            else "undecodable" if all(x is None for x in d.values())
            else "over_length" if long(d)
            else "duplicate" if d["order_id"] is not None and best[ts.date(), d["order_id"]] != preference(p, o, d, ts)
            else "invalid" if not valid
            else "cancelled" if d["status"] == "cancelled"
            else "counted"
        )
    lineage = jobs.message_lineage(spark, odd_dir)
    assert {(r["partition"], r["offset"]): r["outcome"] for r in lineage.collect()} == want
    assert lineage.where("outcome <> 'counted' AND order_date IS NOT NULL").count() == 0
