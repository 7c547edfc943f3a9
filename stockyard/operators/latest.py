"""Latest value per key, as an aggregation.

``max(struct(order..., value))`` picks, per key, the value on the row with the
greatest ordering columns, with ties going to the greatest value. It is an
ordinary aggregate, so Spark combines partial results before the shuffle and
a key holding a large share of the rows costs no more than any other key.
Rows are excluded by nulling the struct (``max`` skips NULLs), so "the
latest non-NULL value" and "the latest row with a condition" are one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def arg_max(values: Sequence, order: Sequence, where: Column | None = None) -> Column:
    """Struct of ``order`` then ``values`` from the greatest row (NULL if no row).

    Read fields with ``.getField(name)``; ordering fields come first, so ties
    on ``order`` are broken by the values themselves (greatest wins).
    """
    fields = _cols(order) + _cols(values)
    packed = F.struct(*fields)
    if where is not None:
        packed = F.when(where, packed)
    return F.max(packed)


def arg_min(values: Sequence, order: Sequence, where: Column | None = None) -> Column:
    """As :func:`arg_max` for the smallest row (ties: smallest values)."""
    packed = F.struct(*(_cols(order) + _cols(values)))
    if where is not None:
        packed = F.when(where, packed)
    return F.min(packed)


def max_if(value, cond: Column) -> Column:
    """Greatest ``value`` over rows meeting ``cond`` (NULL when none)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(cond, value))
