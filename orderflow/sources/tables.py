"""Scans of the order tables, as batch frames or as a stream.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(a file or a folder of files). Reads are plain ``spark.read.parquet`` so that
filters and column selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.schema import MESSAGE_SCHEMA

ORDER_TOPIC = "raw_orders"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_landed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows a job has written to ``path`` so far, or None if it hasn't written any."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed, append-only order table (14 columns)."""
    return read_table(spark, source_dir, "raw_orders")


def read_order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broker records of the order topic, read as one bounded batch."""
    return read_table(spark, source_dir, "order_messages")


def read_product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "product_catalog")


def read_order_stream(
    spark: SparkSession,
    *,
    kafka_servers: str | None = None,
    topic: str = ORDER_TOPIC,
    path: str | None = None,
    max_per_trigger: int = 1000,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to the order topic as a stream of broker records.

    With ``kafka_servers`` this is Spark's Kafka source, from the earliest
    offset, taking at most ``max_per_trigger`` messages per micro-batch. With
    ``path`` it is a file stream over Parquet files of broker records with the
    same columns (key, value, topic, partition, offset, timestamp,
    timestampType); each file is one unit of intake, so
    ``max_per_trigger`` then counts files.
    """
    if kafka_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("maxOffsetsPerTrigger", max_per_trigger)
            .load()
        )
    if not path:
        raise ValueError("give kafka_servers or a path of broker-record files")
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", max_per_trigger)
        .parquet(path)
    )
