"""Sinks: JDBC appends (embedded in-memory Derby, visible only to this
process), replay-safe batch partitions and atomic table replacement."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.schema import RAW_COLUMNS
from orderflow.sources.sinks import append_raw_orders, jdbc_options, overwrite_batch, replace_table
from orderflow.sources.tables import read_landed


def test_jdbc_append_round_trip(spark, sf_tiny):
    raw = spark.read.parquet(f"{sf_tiny}/raw_orders.parquet").limit(50)
    opts = jdbc_options("jdbc:derby:memory:orderflow_test;create=true", "RAW_ORDERS",
                        driver="org.apache.derby.jdbc.EmbeddedDriver")
    append_raw_orders(raw, "", jdbc=opts)
    append_raw_orders(raw, "", jdbc=opts)
    back = spark.read.format("jdbc").options(**opts).load()
    assert back.count() == 2 * raw.count()
    got = back.select([F.col(c.upper()).alias(c) for c in RAW_COLUMNS])
    assert got.select("order_id", "amount").exceptAll(raw.select("order_id", "amount").union(
        raw.select("order_id", "amount"))).count() == 0


def test_overwrite_batch_replaces_only_its_partition(spark):
    target = tempfile.mkdtemp(prefix="batches-") + "/t"
    df = spark.range(5).withColumnRenamed("id", "v")
    overwrite_batch(df, target, 0)
    overwrite_batch(df, target, 1)
    overwrite_batch(df.limit(2), target, 1)
    counts = {r["batch_id"]: r["count"] for r in spark.read.parquet(target).groupBy("batch_id").count().collect()}
    assert counts == {0: 5, 1: 2}


def test_replace_table_swaps_versions(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    first = replace_table(spark, spark.range(3), "swap_check", "t", root)
    second = replace_table(spark, spark.range(7), "swap_check", "t", root)
    assert first != second
    assert spark.table("swap_check.t").count() == 7
    assert spark.read.parquet(first).count() == 3


def test_only_a_missing_table_counts_as_not_landed(spark, tmp_path):
    assert read_landed(spark, str(tmp_path / "none")) is None
    assert read_landed(spark, str(tmp_path)) is None
    (tmp_path / "broken.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        read_landed(spark, str(tmp_path)).collect()
