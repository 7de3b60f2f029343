"""Numbering and looking back within groups, parallel whatever the groups' size.

``row_number() over (partition by g order by o)`` sends every row of a group to
one task. Here the rows are range-partitioned once by group and order, so a large
group spreads over many partitions. Each partition works on its own rows, and what
it needs from earlier ones (how many rows of a group they hold, or their last row)
comes from a table with one row per partition. Results equal the plain windows'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import shared_work_dir

_IN_PIECE = (1 << 33) - 1


def sort_in_pieces(df: DataFrame, order_cols: list[Column]) -> DataFrame:
    """Sort all rows over the partitions, adding ``_piece`` (the partition) and
    ``_at`` (the position in it, from 0).

    Rows with equal keys share a piece. The sorted rows are checkpointed to the
    shared folder, so that every later branch sees the same pieces."""
    shared_work_dir(df.sparkSession)
    placed = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint()
    number = F.monotonically_increasing_id()  # the partition from bit 33 up, the position below
    return placed.withColumn("_id", number).select(
        *placed.columns,
        F.shiftright("_id", 33).cast("int").alias("_piece"),
        F.col("_id").bitwiseAND(_IN_PIECE).alias("_at"),
    )


def number_rows(df: DataFrame, order_cols: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col`` = 0, 1, 2, ... over all rows in ``order_cols``, and
    ``_rows``, the number of all rows."""
    placed = sort_in_pieces(df, order_cols)
    sizes = placed.groupBy("_piece").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        F.col("_piece").alias("_of"),
        (F.sum("_n").over(Window.orderBy("_piece")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows"),
    )
    joined = placed.join(F.broadcast(offsets), F.col("_piece") == F.col("_of"))  # a row per partition
    return joined.withColumn(out_col, F.col("_before") + F.col("_at")).drop("_piece", "_at", "_of", "_before")


def sequence_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], out_col: str, ties: bool = False
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... numbering each group's rows in ``order_cols``.

    With ``ties`` it is ``rank()`` instead of ``row_number()``. With no
    ``group_cols`` all rows are one group; a null key is a group of its own."""
    placed = sort_in_pieces(df, [*map(F.asc_nulls_first, group_cols), *order_cols])
    own = Window.partitionBy(*group_cols, "_piece")
    local = placed.withColumn("_local", F.row_number().over(own.orderBy("_at")))
    # A group that goes on in the next piece ends this one, so the last row's
    # number is how many of the group's rows the piece has.
    ends = local.groupBy("_piece").agg(F.max_by(F.struct(*group_cols, "_local"), "_at").alias("_last"))
    so_far = Window.partitionBy(*[f"_last.{c}" for c in group_cols]).orderBy("_piece")
    carried = (
        ends.withColumn("_next", F.lead("_piece").over(Window.orderBy("_piece")))
        .withColumn("_before", F.sum("_last._local").over(so_far))
        .select("_next", "_before", *[F.col(f"_last.{c}").alias(f"_of_{c}") for c in group_cols])
    )
    if ties:
        local = local.withColumn("_local", F.rank().over(own.orderBy(*order_cols)))
    match = reduce(
        lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_of_{c}")), group_cols, F.col("_piece") == F.col("_next")
    )
    number = F.col("_local") + F.coalesce("_before", F.lit(0))
    return (
        local.join(F.broadcast(carried), match, "left")
        .withColumn(out_col, number.cast("bigint"))
        .drop("_piece", "_at", "_local", "_next", "_before", *[f"_of_{c}" for c in group_cols])
    )


def previous_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], value: str, out_col: str
) -> DataFrame:
    """Add ``out_col`` = ``value`` of the group's previous row in ``order_cols``,
    null for its first, like ``lag``."""
    placed = sort_in_pieces(df, [*map(F.asc_nulls_first, group_cols), *order_cols])
    row = F.struct(*group_cols, F.col(value).alias("_value"))
    ends = placed.groupBy("_piece").agg(F.max_by(row, "_at").alias("_carried"))
    carried = ends.select(F.lead("_piece").over(Window.orderBy("_piece")).alias("_next"), "_carried")
    before = F.coalesce(F.lag(row).over(Window.partitionBy("_piece").orderBy("_at")), F.col("_carried"))
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_before.{c}")), group_cols, F.lit(True))
    return (
        placed.join(F.broadcast(carried), (F.col("_piece") == F.col("_next")) & (F.col("_at") == 0), "left")
        .withColumn("_before", before)
        .withColumn(out_col, F.when(same, F.col("_before._value")))
        .drop("_piece", "_at", "_next", "_carried", "_before")
    )


def fill_forward(df: DataFrame, order_cols: list[Column], value: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = the last non-null ``value`` up to each row in ``order_cols``."""
    placed = sort_in_pieces(df, order_cols)
    ends = placed.where(F.col(value).isNotNull()).groupBy("_piece").agg(F.max_by(value, "_at").alias("_last"))
    pieces = placed.groupBy("_piece").agg(F.count("*").alias("_n")).join(ends, "_piece", "left")
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(F.col("_piece").alias("_of"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = F.last(value, ignorenulls=True).over(Window.partitionBy("_piece").orderBy("_at"))
    return (
        placed.withColumn(out_col, so_far)
        .join(F.broadcast(carried), F.col("_piece") == F.col("_of"))
        .withColumn(out_col, F.coalesce(out_col, "_carried"))
        .drop("_piece", "_at", "_of", "_carried")
    )


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Join on ``cols`` treating NULL keys as equal (NULL is its own group)."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_k_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_k_{c}" for c in cols])
