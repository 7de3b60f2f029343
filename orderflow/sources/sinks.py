"""Writers: raw-table appends, replay-safe batch writes, mart replacement,
named views and publishing to the order topic."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, batch_size: int = 1000) -> dict[str, str]:
    """Options for ``format("jdbc")`` reads and writes of one table."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def append_raw_orders(df: DataFrame, target: str, *, jdbc: dict[str, str] | None = None) -> None:
    """Append rows to the raw order table: Parquet at ``target``, or a JDBC
    table when ``jdbc`` options are given (each task commits its own rows, so
    a JDBC append is at-least-once across a failure)."""
    if jdbc:
        df.write.format("jdbc").options(**jdbc).mode("append").save()
    else:
        df.write.mode("append").parquet(target)


def overwrite_batch(df: DataFrame, target: str, batch_id: int, column: str = "batch_id", within: str | None = None) -> None:
    """Write one micro-batch as its own ``batch_id`` partition, replacing that
    partition if it exists, so a replayed batch replaces its rows instead of
    adding them. Other partitions are untouched (dynamic overwrite). ``within`` names
    a column that divides the table first, such as the landing date."""
    (
        df.withColumn(column, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*[within] * (within is not None), column)
        .parquet(target)
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Expose a query under a name. Being kept as SQL, it lists its tables' files
    on every read, so rows that land later show up."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")


def add_landing_date(df: DataFrame) -> DataFrame:
    """Add ``ingest_date``, the UTC date a row landed."""
    return df.withColumn("ingest_date", F.to_date("ingested_at"))


def append_by_landing_date(df: DataFrame, target: str, one_date: bool = False) -> None:
    """Append raw rows to a table divided by ``ingest_date``, the date they landed.

    Other dates' files stay as they are. Rows are regrouped by date before the write,
    a busy date over several files, unless all are of ``one_date``."""
    dated = add_landing_date(df)
    (dated if one_date else dated.hint("rebalance", "ingest_date")).write.mode("append").partitionBy("ingest_date").parquet(target)


def stored_days(spark: SparkSession, target: str, schema: T.StructType, column: str = "broker_date") -> DataFrame:
    """The rows of a table divided by day."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(column, T.DateType())])).parquet(target)


def replace_days(df: DataFrame, target: str, emptied: list[dt.date], column: str = "broker_date") -> None:
    """Replace the days that ``df`` has rows of in a table divided by day, and empty the
    days in ``emptied``.

    Other days' files stay as they are. Rows are regrouped by day before the write, a
    busy day over several files."""
    regrouped = df.hint("rebalance", column)
    regrouped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(target)
    spark, schema = df.sparkSession, T.StructType([f for f in df.schema if f.name != column])
    nothing = spark.createDataFrame([], schema).coalesce(1)
    left = stored_days(spark, target, schema, column).where(F.col(column).isin(emptied)).select(column).distinct()
    for (day,) in left.collect():
        nothing.write.mode("overwrite").parquet(f"{target}/{column}={day}")


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str,
                  root: str | None = None) -> str:
    """Replace ``database.table`` with ``df`` so a reader sees the old or the
    new table, never a mix.

    The rows are written to a fresh version folder first; only when that write
    has committed does the catalog entry switch to it, which is one metadata
    update. Returns the version folder. Earlier versions stay on storage for
    readers that still hold them; retention is left to the operator.
    """
    root = (root or f"{warehouse_root(spark)}/{database}.db/_versions").rstrip("/")
    location = f"{root}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return location


def replace_buckets(df: DataFrame, database: str, table: str, column: str = "bucket", root: str | None = None) -> None:
    """Replace those buckets of ``database.table`` that ``df`` has rows of.

    The rows are written to a new version folder; then each bucket's catalog entry
    switches to it, so a reader sees a bucket's old or new rows, never a mix, and other
    buckets' files are left alone. A switch that was cut short is completed by running
    the same merge again. Rows are written where they are, a file for each task and
    bucket, so a bucket of any size is never moved to one task."""
    spark = df.sparkSession
    name = f"`{database}`.`{table}`"
    root = (root or f"{warehouse_root(spark)}/{database}.db/_versions").rstrip("/")
    location = f"{root}/{table}/v-{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{root}/{table}'")
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    added = []
    for (bucket,) in spark.read.parquet(location).select(column).distinct().collect():
        place = f"PARTITION (`{column}`='{bucket}')"
        if f"{column}={bucket}" in known:
            spark.sql(f"ALTER TABLE {name} {place} SET LOCATION '{location}/{column}={bucket}'")
        else:
            added.append(f"{place} LOCATION '{location}/{column}={bucket}'")
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    spark.sql(f"REFRESH TABLE {name}")


def publish_options(servers: str, topic: str) -> dict[str, str]:
    """Kafka sink options: all in-sync replicas acknowledge, up to three retries."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "3",
    }


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` records to the order topic."""
    messages.select("key", "value").write.format("kafka").options(**publish_options(servers, topic)).save()
