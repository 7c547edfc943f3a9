"""Carrying whole input rows through an operator, whatever their columns are called."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_row(docs: DataFrame, *columns: str | Column) -> tuple[DataFrame, str]:
    """``row`` (each row of ``docs`` as a struct) and ``columns``, and the type of ``row``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), *columns)
    return rows, rows.schema["row"].dataType.simpleString()


def from_row(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """``batches`` with ``column`` taken out of ``row``, so that Spark need not send it twice."""
    return (b.append_column(column, b.column("row").field(column)) for b in batches)
