"""Numbering and looking back over range partitions equal the plain windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderflow.operators import ranking, staging


def same_rows(got, want):
    assert got.exceptAll(want.select(got.columns)).count() == 0
    assert got.count() == want.count()


@pytest.fixture(scope="module")
def grouped(spark):
    # Made-up rows: one group holds almost all, one key is null, many values tie.
    rows = [("hot" if i % 50 else None if i % 100 else "cold", float((i * 7) % 131), i) for i in range(6000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep tiny pieces apart
    yield spark.createDataFrame(rows, "g string, v double, id long").repartition(7)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sequence_equals_row_number(spark, odd_dir):
    minimal = staging.stg_orders_minimal(spark.read.parquet(f"{odd_dir}/raw_orders.parquet"))
    order = [F.desc_nulls_first("amount_usd"), F.asc("order_id"), F.asc_nulls_first("status_clean")]
    got = ranking.sequence_within_groups(minimal, ["order_date"], order, "r")
    want = minimal.withColumn("r", F.row_number().over(Window.partitionBy("order_date").orderBy(*order)))
    same_rows(got.select("order_id", "amount_usd", "status_clean", "order_date", "r"), want)


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_hot_group_is_numbered_over_several_pieces(grouped, groups):
    pieces = ranking.sort_in_pieces(grouped, [*map(F.asc, groups), F.asc("id")])
    assert pieces.where("g = 'hot'").select("_piece").distinct().count() > 2
    got = ranking.sequence_within_groups(grouped, groups, [F.asc("id")], "r")
    window = Window.partitionBy(*groups).orderBy("id")
    same_rows(got, grouped.withColumn("r", F.row_number().over(window)))
    ranked = ranking.sequence_within_groups(grouped, groups, [F.desc("v")], "r", ties=True)
    window = Window.partitionBy(*groups).orderBy(F.desc("v"))
    same_rows(ranked, grouped.withColumn("r", F.rank().over(window)))


def test_previous_equals_lag(grouped):
    got = ranking.previous_within_groups(grouped, ["g"], [F.asc("id")], "v", "prev")
    same_rows(got, grouped.withColumn("prev", F.lag("v").over(Window.partitionBy("g").orderBy("id"))))


def test_number_rows_and_fill_forward_span_pieces(grouped):
    got = ranking.number_rows(grouped, [F.asc("id")], "n")
    assert got.where("n != id or _rows != 6000").count() == 0
    sparse = grouped.withColumn("mark", F.when(F.col("id") % 2500 == 10, F.col("id")))
    filled = ranking.fill_forward(sparse, [F.asc("id")], "mark", "last_mark")
    window = Window.orderBy("id")
    same_rows(filled, sparse.withColumn("last_mark", F.last("mark", ignorenulls=True).over(window)))


def test_no_rows(grouped):
    empty = grouped.limit(0)
    assert ranking.sequence_within_groups(empty, ["g"], [F.asc("id")], "r").count() == 0
    assert ranking.number_rows(empty, [F.asc("id")], "n").count() == 0
