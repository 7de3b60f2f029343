"""Aggregate measures the marts are made of."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(predicate: Column) -> Column:
    """Rows matching ``predicate``; 0 when none do, NULL predicates not counted."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def sum_where(predicate: Column, value: Column) -> Column:
    """Sum of ``value`` over rows matching ``predicate``; the others add 0."""
    return F.sum(F.when(predicate, value).otherwise(F.lit(0)))


def avg_as_double(total: Column, count: Column) -> Column:
    """An average as a double: the exact sum converted once, then divided."""
    return total.cast("double") / F.nullif(count, F.lit(0))


@cache
def exact_pct(part: str, whole: str) -> Column:
    """``part * 100 / whole`` rounded half away from zero to 2 decimals,
    computed exactly in integers; NULL when ``whole`` is 0.

    ``part`` and ``whole`` are non-negative integer column names. Rounding a
    floating-point quotient instead would turn 23 of 160 (14.375) into 14.37.
    """
    hundredths = F.expr(f"({part} * 20000 + {whole}) div (2 * nullif({whole}, 0))")
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
