"""Row-to-row steps within a key (next row, running maximum and sums), safe for hot keys.

A plain ``lead()`` or running ``max()`` over ``Window.partitionBy(key)``
sorts every row of a key in one task. Here each key is also split by a
bucket column that is monotone in the row order (a day, a range of ids).
The step runs inside each (key, bucket); rows at a bucket edge take their
value from one aggregated row per bucket through a small window over
buckets, whose size is the number of buckets of a key, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__ord_bucket"


def next_in_order(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
                  out: dict[str, str]) -> DataFrame:
    """Add ``out`` columns (source -> name) from the key's next row in ``order``.

    ``order`` must be a total order within a key (end it with a unique
    column) and ``bucket`` must not decrease along it. The last row of a key
    gets NULLs.
    """
    by, order = list(by), list(order)
    srcs = list(out)
    x = df.withColumn(_B, bucket)
    w = Window.partitionBy(*by, _B).orderBy(*order)
    x = x.withColumn("__ord_last", F.lead(F.lit(1)).over(w).isNull())
    for src, dst in out.items():
        x = x.withColumn(dst, F.lead(src).over(w))
    # First row of every bucket, and for each bucket the first row of the next one.
    firsts = (x.groupBy(*by, _B)
              .agg(F.min(F.struct(*[F.col(c) for c in order],
                                  *[F.col(s).alias(f"__ord_v{i}") for i, s in enumerate(srcs)]))
                   .alias("__ord_first")))
    wb = Window.partitionBy(*by).orderBy(_B)
    carry = firsts.select(*by, _B, F.lead("__ord_first").over(wb).alias("__ord_next"))
    x = x.join(carry, [*by, _B], "left")
    for i, (src, dst) in enumerate(out.items()):
        x = x.withColumn(dst, F.when(F.col("__ord_last"), F.col("__ord_next").getField(f"__ord_v{i}"))
                         .otherwise(F.col(dst)))
    return x.drop(_B, "__ord_last", "__ord_next")


def max_before(df: DataFrame, by: Sequence[str], order: str, value: str, bucket: Column,
               name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the key strictly before in ``order``.

    ``order`` must be unique within a key and ``bucket`` must not decrease
    along it. NULL when there is no earlier row.
    """
    by = list(by)
    x = df.withColumn(_B, bucket)
    w = (Window.partitionBy(*by, _B).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    x = x.withColumn("__ord_in", F.max(value).over(w))
    per_bucket = x.groupBy(*by, _B).agg(F.max(value).alias("__ord_bmax"))
    wb = (Window.partitionBy(*by).orderBy(_B)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*by, _B, F.max("__ord_bmax").over(wb).alias("__ord_carry"))
    x = x.join(carry, [*by, _B], "left")
    return (x.withColumn(name, F.greatest("__ord_in", "__ord_carry"))
            .drop(_B, "__ord_in", "__ord_carry"))


def sums_before(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
                out: dict[str, str]) -> DataFrame:
    """Add ``out`` columns (source -> name): sums over the key's rows strictly before in ``order``.

    ``order`` must be a total order within a key, and ``bucket`` must not decrease along it.
    The first row of a key gets zeros.
    """
    by = list(by)
    x = df.withColumn(_B, bucket)
    w = Window.partitionBy(*by, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    wb = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = (x.groupBy(*by, _B).agg(*[F.sum(s).alias(f"__ord_b{d}") for s, d in out.items()])
             .select(*by, _B, *[F.sum(f"__ord_b{d}").over(wb).alias(f"__ord_b{d}")
                                for d in out.values()]))
    x = x.select("*", *[F.sum(s).over(w).alias(d) for s, d in out.items()]).join(carry, [*by, _B])
    zero = F.lit(0)
    return x.withColumns({d: F.coalesce(d, zero) + F.coalesce(f"__ord_b{d}", zero)
                          for d in out.values()}).drop(_B, *[f"__ord_b{d}" for d in out.values()])
