"""Run an Arrow function over the texts of a table, keeping the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.llm.words import slices


def add_text_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, object]],
    fields: dict[str, T.DataType],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with columns that ``compute`` derives from runs of its rows.

    ``compute`` gets a record batch of about two megabytes of text and returns a
    value per row for each name in ``fields``. ``keep`` names the input columns
    to return (all by default); one with a new column's name is replaced.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields]
    read = list(dict.fromkeys([*(df.columns if keep is None else keep), text]))
    schema = T.StructType(
        [df.schema[c] for c in kept] + [T.StructField(name, kind) for name, kind in fields.items()]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept]
                    + [_array(made[name], kind) for name, kind in fields.items()],
                    [*kept, *fields],
                )

    return df.select(*[_quoted(c) for c in read]).mapInArrow(run, schema)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _array(values: object, kind: T.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    return pa.array(values, _ARROW[kind])


_ARROW = {
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.DoubleType(): pa.float64(),
    T.BooleanType(): pa.bool_(),
    T.StringType(): pa.string(),
    T.BinaryType(): pa.binary(),
    T.ArrayType(T.LongType()): pa.list_(pa.int64()),
    T.ArrayType(T.IntegerType()): pa.list_(pa.int32()),
    T.ArrayType(T.StringType()): pa.list_(pa.string()),
}
