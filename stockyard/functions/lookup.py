"""Dictionary lookups with defaults, and fixed-depth parent hops.

A lookup is a left join to a dictionary with a unique key; a missing key or
a NULL attribute gives the default (0, as the source system writes "unset").
Dictionaries are broadcast only when their size is bounded: either the
caller knows it (``broadcast=True``), or the row count from the dictionary
check is under ``max_broadcast_rows``. Otherwise the join stays a shuffle
join and adaptive execution may still pick a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dictionary (rows) that is broadcast without a runtime size check.
MAX_BROADCAST_ROWS = 2_000_000


def sized(dim: DataFrame, rows: int | None = None, broadcast: bool | None = None,
          max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a dictionary whose size is known to be bounded."""
    if broadcast is None:
        broadcast = rows is not None and rows <= max_broadcast_rows
    return F.broadcast(dim) if broadcast else dim


def lookup(df: DataFrame, dim: DataFrame, on: str, key: str, attrs: dict[str, str],
           default=0, broadcast: bool | None = None, rows: int | None = None) -> DataFrame:
    """Add ``attrs`` (dictionary column -> output name) looked up by ``df[on] == dim[key]``.

    A NULL ``on`` value, a missing key or a NULL attribute gives ``default``.
    """
    right = dim.select(F.col(key).alias("__lk_key"),
                       *[F.col(src).alias(f"__lk_{dst}") for src, dst in attrs.items()])
    right = sized(right, rows=rows, broadcast=broadcast)
    joined = df.join(right, F.col(on) == F.col("__lk_key"), "left").drop("__lk_key")
    for dst in attrs.values():
        value = F.col(f"__lk_{dst}")
        if default is not None:
            value = F.coalesce(value, F.lit(default))
        joined = joined.withColumn(dst, value).drop(f"__lk_{dst}")
    return joined


def lookup_chain(df: DataFrame, dim: DataFrame, start: str, key: str, parent: str,
                 outputs: list[str], default=0, broadcast: bool | None = None,
                 rows: int | None = None) -> DataFrame:
    """Follow ``parent`` pointers one step per output column, defaulting at each step.

    ``outputs[0]`` is the parent of ``start``, ``outputs[1]`` its parent, and so
    on; exactly ``len(outputs)`` steps are taken, also through loops.
    """
    current = start
    for out in outputs:
        df = lookup(df, dim, current, key, {parent: out}, default=default,
                    broadcast=broadcast, rows=rows)
        current = out
    return df
