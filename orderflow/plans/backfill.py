"""Rebuild the raw order table from the topic, one broker day at a time.

After a loss or a decoding fix, the topic's records are decoded again and replace what
the raw table holds for their days. A day's rows and rejects are partitions of their own,
so running days again changes nothing else.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.messages import decode_order_messages, over_limit_columns, survivor_key
from orderflow.plans import refresh
from orderflow.schema import RAW_COLUMNS, RAW_SCHEMA
from orderflow.sources.sinks import replace_days, stored_days

REJECT_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + [f for f in RAW_SCHEMA.fields if f.name != "ingested_at"]
    + [T.StructField("bad_columns", T.ArrayType(T.StringType()))]
)


def messages_of_days(messages: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Records whose broker time is on a UTC date from ``first`` to ``last``, inclusive;
    the bounds reach the scan."""
    if first:
        messages = messages.where(F.col("timestamp") >= F.lit(first).cast("timestamp"))
    if last:
        messages = messages.where(F.col("timestamp") < F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
    return messages


def backfill_raw_orders(
    messages: DataFrame, raw_target: str, reject_target: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Land the topic's records of some broker days again and report each day.

    Rows over the raw table's length limits go to ``reject_target`` with the columns at
    fault. Of the others, the preferred message of each order id lands, once a day; all
    null ids count as one. Both tables are divided by ``broker_date``. Returns per day the
    messages read and the rows rejected and landed."""
    spark = messages.sparkSession
    chosen = messages_of_days(messages, first, last)
    decoded = decode_order_messages(chosen, keep=("partition", "offset", "timestamp"))
    tagged = decoded.withColumns({"broker_date": F.to_date("timestamp"), "bad_columns": over_limit_columns()})
    payload = [c for c in RAW_COLUMNS if c not in ("order_id", "ingested_at")]
    best = F.min(F.struct(survivor_key().alias("_key"), *payload)).alias("_best")
    kept = tagged.where(F.size("bad_columns") == 0).groupBy("broker_date", "order_id").agg(best)
    landed = kept.select("broker_date", "order_id", "_best.*").withColumn("ingested_at", F.current_timestamp())
    rejected = tagged.where(F.size("bad_columns") > 0)

    per_day = tagged.groupBy("broker_date").agg(F.count("*").alias("messages"), F.count_if(F.size("bad_columns") > 0).alias("rejected"))
    days = per_day.collect()  # one row per day
    replace_days(landed.select(*RAW_COLUMNS, "broker_date"), raw_target, [d.broker_date for d in days if d.messages == d.rejected])
    replace_days(rejected.select(*REJECT_SCHEMA.names, "broker_date"), reject_target, [d.broker_date for d in days if not d.rejected])
    stored = stored_days(spark, raw_target, RAW_SCHEMA).groupBy("broker_date").agg(F.count("*").alias("landed"))
    report = spark.createDataFrame(days, "broker_date date, messages bigint, rejected bigint").join(stored, "broker_date", "left")
    return report.withColumn("landed", F.coalesce("landed", F.lit(0)))


def topic_to_marts(messages: DataFrame, folder: str, database: str = "topic_marts") -> DataFrame:
    """Run the whole chain over the topic: land it under ``folder``, publish the two models
    as views, replace the three marts in ``database``, and test them with the 16 rules.

    One row per stage with its rows, its revenue where it has one, and the number of its
    rules that fail; a failing rule stops nothing."""
    spark = messages.sparkSession
    days = backfill_raw_orders(messages, f"{folder}/raw_orders", f"{folder}/rejected_messages")
    read, rejected, landed = days.agg(*[F.sum(c) for c in ("messages", "rejected", "landed")]).first()
    counts = [("order_messages", read or 0, None), ("rejected", rejected or 0, None), ("raw_orders", landed or 0, None)]
    if not landed:  # the views take the table's columns from its files
        spark.createDataFrame([], RAW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/raw_orders/broker_date=1970-01-01")
    refresh.publish_models(spark, f"{folder}/raw_orders")
    enriched = spark.table("int_orders_enriched")
    rows, revenue = enriched.agg(F.count("*"), F.sum(F.when(F.col("is_successful"), F.col("amount"))).cast("decimal(30,2)")).first()
    counts += [("stg_orders", rows, None), ("int_orders_enriched", rows, revenue or Decimal(0))]
    counts += refresh.store_marts(spark, stored_days(spark, f"{folder}/raw_orders", RAW_SCHEMA), database)
    failing = refresh.check_models(spark, database).groupBy(F.col("model").alias("stage")).agg(F.count_if(F.col("failures") > 0).alias("failed_rules"))
    stages = spark.createDataFrame(counts, "stage string, row_count bigint, revenue decimal(30,2)")
    return stages.join(failing, "stage", "left")
