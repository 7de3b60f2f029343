"""Broker records of the order topic: decoding, inspection and encoding.

Decoding is ``from_json`` with the declared 12-field schema, so it runs in the
JVM on any frame, batch or stream. Bad input never raises: a body that is not
a JSON object gives all-NULL fields, a member of the wrong type gives a NULL
for that member only, and money and time values that do not parse become NULL.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.text import utf8_text
from orderflow.functions.times import format_event_time, parse_event_time, seconds_between
from orderflow.schema import (
    COLUMN_LIMITS,
    EVENT_FIELDS,
    HIGH_VALUE_THRESHOLD,
    MONEY,
    WIRE_SCHEMA,
)
from orderflow.operators.staging import cleaned_text_columns, date_part_columns, valid_order_predicate

# Seconds an event may trail the stream's event-time watermark before it is late.
WATERMARK_DELAY_SECONDS = 600


_STRICT = {"allowSingleQuotes": "false"}


def parse_body(value: Column) -> Column:
    """The JSON body as a struct of the 12 wire fields (NULL for a body that
    is not one JSON object).

    The body is parsed as the only element of a list, which fails on text after
    the object and on several objects; a bad field alone is NULL. A second list,
    with the body's length, follows: if it isn't found in its place, the body has
    brackets of its own that end the first list early. Numbers and other values of
    text fields are kept as their JSON text."""
    text = value.cast("string")
    wrapped = F.concat(F.lit("[["), text, F.lit('],[{"quantity":'), F.length(text), F.lit("}]]"))
    lists = F.from_json(wrapped, T.ArrayType(T.ArrayType(WIRE_SCHEMA)), _STRICT)

    def is_whole(found: Column) -> Column:
        ends = F.get(F.get(found, F.lit(1)), F.lit(0))["quantity"] == F.length(text)
        return (F.size(found) == 2) & (F.size(found[0]) == 1) & ends

    return F.get(F.filter(F.array(lists), is_whole), F.lit(0))[0][0]


def typed_fields(body: Column) -> list[Column]:
    """The 12 typed event fields from a parsed body.

    Prices are JSON numbers rounded half away from zero to decimal(10,2);
    strings, NaN and values of 10^8 or more give NULL. ``event_ts`` is
    ISO-8601 text converted to UTC."""
    cols = []
    for name in EVENT_FIELDS:
        field = body[name]
        if name in ("unit_price", "amount"):
            field = field.try_cast(MONEY)
        elif name == "event_ts":
            field = parse_event_time(field)
        cols.append(field.alias(name))
    return cols




def decode_order_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per broker record: the ``keep`` columns, the 12 typed event
    fields and the high-value flag.

    The body is parsed once into a struct column and the fields are taken
    from it in a second projection, which Catalyst keeps separate because
    the parse is expensive, so each message is parsed exactly once."""
    body, fields = _decoding_columns()
    parsed = messages.select(*keep, body)
    return parsed.select(*keep, *fields)


@cache
def _decoding_columns() -> tuple[Column, tuple[Column, ...]]:
    """The parse and the typed fields plus flag, built once and reused."""
    body = parse_body(F.col("value")).alias("_body")
    fields = (*typed_fields(F.col("_body")), (F.col("_body.amount").try_cast(MONEY) > HIGH_VALUE_THRESHOLD)
              .alias("is_high_value"))
    return body, fields


@cache
def decoded_any_field() -> Column:
    """True when at least one of the 12 decoded fields is not NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in EVENT_FIELDS])


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Records whose body yields no order field at all, with their key and
    body as text for inspection and replay."""
    decoded = decode_order_messages(messages, keep=("partition", "offset", "key", "value"))
    return decoded.where(~decoded_any_field()).select(
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
        F.when(F.col("value").isNull(), "null_value").otherwise("not_an_order").alias("reason"),
    )


def message_key_mismatch(messages: DataFrame) -> DataFrame:
    """Records whose key is missing or differs from the order id in the body,
    so they were routed to a partition by the wrong key."""
    decoded = decode_order_messages(messages, keep=("partition", "offset", "key"))
    key_text = utf8_text(F.col("key"))
    return decoded.where(
        F.col("order_id").isNotNull() & (F.col("key").isNull() | (key_text != F.col("order_id")))
    ).select("partition", "offset", key_text.alias("key_text"), "order_id")


def late_arrivals(messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Records that reached the broker more than ``delay_seconds`` after their
    event time; the lag is in seconds with microsecond fraction."""
    decoded = decode_order_messages(messages, keep=("partition", "offset", "timestamp"))
    lag = seconds_between(F.col("timestamp"), F.col("event_ts"))
    return decoded.where(
        F.col("event_ts").isNotNull()
        & (F.unix_micros("timestamp") - F.unix_micros("event_ts") > delay_seconds * 1_000_000)
    ).select("partition", "offset", "order_id", "event_ts", F.col("timestamp").alias("broker_ts"), lag.alias("lag_seconds"))


@cache
def over_limit_columns() -> Column:
    """Names of the text columns longer than the raw table allows, sorted;
    an empty array when the row fits. Lengths count characters."""
    names = sorted(COLUMN_LIMITS)
    flags = [F.when(F.length(c) > COLUMN_LIMITS[c], F.lit(c)) for c in names]
    return F.array_compact(F.array(*flags))


def conform_raw_orders(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into those that fit the raw table's column limits
    and those that do not. Returns ``(fits, rejects)``; rejects carry
    ``bad_columns``. No value is ever truncated."""
    tagged = decoded.withColumn("bad_columns", over_limit_columns())
    fits = tagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    rejects = tagged.where(F.size("bad_columns") > 0)
    return fits, rejects


@cache
def stage_outcome() -> Column:
    """Where a decoded message ends up on its way to the staging model."""
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(~decoded_any_field(), "undecodable")
        .when(F.size(over_limit_columns()) > 0, "over_length")
        .when(~F.coalesce(valid_order_predicate(), F.lit(False)), "invalid")
        .otherwise("valid")
    )


def stage_loss_breakdown(messages: DataFrame) -> DataFrame:
    """Messages per outcome between the topic and the staging model."""
    decoded = decode_order_messages(messages, keep=("value",))
    return decoded.groupBy(stage_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


@cache
def survivor_key() -> Column:
    """Order of preference among messages of one order id: earliest event
    time (NULL last), then earliest broker time, partition, offset."""
    return F.struct(
        F.col("event_ts").isNull().alias("no_ts"),
        F.col("event_ts"),
        F.col("timestamp"),
        F.col("partition"),
        F.col("offset"),
    )


def dedup_orders_batch(messages: DataFrame) -> DataFrame:
    """One message per decoded order id over the whole topic (all NULL ids
    form one group), keeping the preferred message of ``survivor_key``.

    ``min`` of a struct is a mergeable aggregate, so an order id repeated
    across many tasks is reduced per task before the shuffle."""
    decoded = decode_order_messages(messages, keep=("partition", "offset", "timestamp"))
    best = decoded.groupBy("order_id").agg(F.min(survivor_key()).alias("_best"))
    return best.select("order_id", F.col("_best.partition").alias("partition"), F.col("_best.offset").alias("offset"))


def encode_order_messages(orders: DataFrame) -> DataFrame:
    """Order rows as broker records: ``key`` is the order id as UTF-8 bytes,
    ``value`` a UTF-8 JSON object of the 12 event fields (event time as
    ISO-8601 UTC text without offset). Decoding the value gives the row back."""
    body = F.struct(
        *[
            (format_event_time(F.col(c)) if c == "event_ts" else F.col(c)).alias(c)
            for c in EVENT_FIELDS
        ]
    )
    return orders.select(
        F.col("order_id").cast("binary").alias("key"),
        F.to_json(body).cast("binary").alias("value"),
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """How message bodies depart from the 12 declared fields, one row per field.

    Counts the bodies that have each member, lack it, hold JSON null, or hold a value
    that decodes to NULL, and when the member was first and last seen. Members that
    were never declared show up with their names. Of a name repeated in one body the
    last value counts. Bodies that are not JSON objects are left out."""
    body, fields = _decoding_columns()
    usable = F.array_compact(F.array(*[F.when(field.isNotNull(), F.lit(name)) for name, field in zip(EVENT_FIELDS, fields)]))
    member = F.from_json(F.concat(F.lit('{"body":'), F.col("value").cast("string"), F.lit("}")), "body map<string,string>", _STRICT)
    members = F.map_entries(member["body"])
    bodies = messages.select("timestamp", "value", body).where("_body IS NOT NULL").select("timestamp", usable.alias("usable"), members.alias("members"))
    names = F.col("members.key")
    last = F.filter("members", lambda m, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), m["key"]))
    # An entry without a name stands for the body itself.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    entries = bodies.select("timestamp", "usable", F.explode(F.concat(whole, last)).alias("m"))
    seen = entries.groupBy(F.col("m.key").alias("field")).agg(
        F.count("*").alias("present"),
        F.count_if(F.col("m.value").isNull()).alias("null_values"),
        F.count_if(F.col("m.value").isNotNull() & ~F.array_contains("usable", F.col("m.key"))).alias("unusable"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    declared = messages.sparkSession.createDataFrame([(name, True) for name in EVENT_FIELDS], "field string, declared boolean")
    total = F.coalesce(seen.where("field IS NULL").select("present").scalar(), F.lit(0))
    count = lambda c: F.coalesce(c, F.lit(0))
    return seen.where("field IS NOT NULL").join(declared, "field", "full").select(
        "field",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        count("present").alias("present"),
        (total - count("present")).alias("missing"),
        count("null_values").alias("null_values"),
        F.when(F.col("declared"), count("unusable")).alias("unusable"),
        "first_seen",
        "last_seen",
    )


def message_lineage(messages: DataFrame) -> DataFrame:
    """Where every broker record ends up: the stage that drops it, or the row of the
    daily revenue mart it counts towards.

    The UTC date of the broker time is one batch, in which one message per order id
    lands, as in ``survivor_key``."""
    decoded = decode_order_messages(messages, keep=("partition", "offset", "timestamp", "value"))
    tagged = decoded.withColumns({"broker_date": F.to_date("timestamp"), "stage": stage_outcome()})
    lands = tagged.where("order_id IS NOT NULL AND stage IN ('invalid', 'valid')")
    first = lands.groupBy("broker_date", "order_id").agg(F.min(survivor_key()).alias("_first"))
    joined = tagged.join(first, ["broker_date", "order_id"], "left")
    beaten = (F.col("_first.partition") != F.col("partition")) | (F.col("_first.offset") != F.col("offset"))
    outcome = (
        F.when(F.col("stage").isin("null_value", "undecodable", "over_length"), F.col("stage"))
        .when(beaten, "duplicate")
        .when(F.col("stage") == "invalid", "invalid")
        .when(F.col("status") == "cancelled", "cancelled")
        .otherwise("counted")
    )
    clean = {**date_part_columns(), **cleaned_text_columns()}
    counted = joined.withColumn("outcome", outcome)
    keys = [F.when(F.col("outcome") == "counted", clean[c]).alias(c) for c in ("order_date", "city", "category")]
    return counted.select("partition", "offset", "order_id", "outcome", *keys)
