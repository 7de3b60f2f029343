"""Deal rows into shards by a reproducible shuffle that can be computed per row.

Rows get global numbers in the order of their keys. A Feistel network permutes the
numbers; its domain, a rectangle just larger than the number of rows, is brought
down to it by cycle walking: a value outside is permuted again until it is inside.
Position p of the shuffled order is slot ``p div shards`` of shard ``p mod shards``,
so anyone can compute where a row goes, or which row has a slot, without a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.ranking import number_rows

ROUNDS = 4


def _feistel(value: Column, left_size: Column, right_size: Column, seed: int) -> Column:
    """Permute the numbers below ``left_size * right_size``: each half in turn
    is shifted by a hash of the other."""
    right = F.pmod(value, right_size)
    left = F.call_function("div", value, right_size)
    for turn in range(ROUNDS // 2):
        left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(2 * turn)), left_size), left_size)
        right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(2 * turn + 1)), right_size), right_size)
    return left * right_size + right


def permute(value: Column, size: Column, seed: int) -> Column:
    """A permutation of 0 .. ``size`` - 1, as an expression.

    Fewer than ``left_size`` values of the rectangle lie outside, so no walk takes
    more steps than that, and few rows walk at all."""
    left_size = F.greatest(F.ceil(F.sqrt(size.cast("double"))), F.lit(1)).cast("bigint")
    right_size = F.ceil(size / left_size).cast("bigint")
    once = _feistel(value, left_size, right_size, seed)
    walk = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), left_size),
        once,
        lambda at, _: F.when(at < size, at).otherwise(_feistel(at, left_size, right_size, seed)),
    )
    return F.when(once < size, once).otherwise(walk)


def shuffle_into_shards(df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long) to every row of ``df``.

    Shards differ by one row at most and their slots have no gaps. The result depends
    on the rows, ``order_by``, ``shards`` and ``seed`` only, not on how the table is
    stored; rows that are equal in ``order_by`` may change places with one another, so
    name columns that tell rows apart. Nulls sort first. Input columns with the new
    names are replaced; an empty table stays empty.
    """
    rows = df.drop("shard", "slot")
    numbered = number_rows(rows, [F.asc_nulls_first(c) for c in order_by], "_number")
    placed = numbered.withColumn("_place", permute(F.col("_number"), F.col("_rows"), seed))
    return placed.select(
        *rows.columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"_place div {int(shards)}").alias("slot"),
    )
