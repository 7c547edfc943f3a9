"""As-of join: match each left row with the nearest right row of the same key in time.

Spark has no public as-of join, and an inequality join followed by ranking
is quadratic per key. Here both sides are unioned, sorted by time inside each
key, and a running ``last(..., ignorenulls)`` carries the latest right row to
every left row: one shuffle, linear work.

Skew: a plain window puts all rows of one key in one task. With
``bucket_seconds`` set, each key is also split into time buckets. Matches
inside a bucket come from the window over ``(key, bucket)``; a left row whose
match lies in an earlier bucket takes the carried-in value, which is computed
from one aggregated row per right bucket (a small window over buckets, not
rows). A key that holds a large share of the rows is thus spread over as many
tasks as it has buckets.
A key that is hot within a single bucket needs a smaller ``bucket_seconds``
(an hour instead of a day); the result does not depend on the bucket size.

Right rows with a NULL key or time never match; left rows with one get no
match. Right rows are first reduced to one row per key and time (ties: the
greatest payload in struct order), so at an equal time the greatest payload
wins in both directions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.time import epoch_seconds

_T, _SIDE, _PAY, _BKT = "__asof_t", "__asof_side", "__asof_payload", "__asof_bucket"


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str] | str, left_time: str,
              right_time: str, payload: dict[str, str], direction: str = "backward",
              strict: bool = True, bucket_seconds: int | None = None,
              keep_misses: bool = True) -> DataFrame:
    """Add ``payload`` columns (right column -> output name) from the matched right row.

    ``direction="backward"`` matches the latest right row with time before the
    left time (``strict``: strictly before); ``"forward"`` the earliest right
    row after it. Misses give NULL payload, or are dropped when
    ``keep_misses=False``. Payload values may be NULL only where NULL is
    acceptable as "no value"; a right row whose payload fields are all NULL
    still counts as a match.
    """
    by = [by] if isinstance(by, str) else list(by)
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    forward = direction == "forward"
    out_names = list(payload.values())
    left_cols = left.columns

    # Right side: one row per key and time; payload packed in a struct with a
    # marker field so an all-NULL payload is still a match.
    usable = F.col(right_time).isNotNull()
    for k in by:
        usable = usable & F.col(k).isNotNull()
    r = (right.where(usable)
         .select(*by, F.col(right_time).alias(_T),
                 F.struct(F.lit(True).alias("__m"),
                          *[F.col(src).alias(dst) for src, dst in payload.items()])
                 .alias(_PAY))
         .groupBy(*by, _T).agg(F.max(_PAY).alias(_PAY)))

    # Side order at equal times: for a strict match the left row comes first
    # (it must not see right rows of its own time); otherwise the right row.
    left_side, right_side = (0, 1) if strict else (1, 0)
    l_tagged = left.withColumn(_T, F.col(left_time)).withColumn(_SIDE, F.lit(left_side))
    r_tagged = r.withColumn(_SIDE, F.lit(right_side))

    part = list(by)
    if bucket_seconds:
        bucket = F.floor(epoch_seconds(_T) / F.lit(int(bucket_seconds))).cast("long")
        l_tagged = l_tagged.withColumn(_BKT, bucket)
        r_tagged = r_tagged.withColumn(_BKT, bucket)
        part = part + [_BKT]

    t_order = F.col(_T).desc() if forward else F.col(_T).asc()
    w = (Window.partitionBy(*part).orderBy(t_order, F.col(_SIDE).asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    unioned = l_tagged.unionByName(r_tagged, allowMissingColumns=True)
    matched = (unioned.withColumn("__asof_match", F.last(_PAY, ignorenulls=True).over(w))
               .where(F.col(_SIDE) == left_side))

    if bucket_seconds:
        # Carry-in: the nearest right row in an earlier bucket (backward) or a
        # later bucket (forward), from one aggregated row per right bucket.
        edge = F.max if not forward else F.min
        r_edges = (r_tagged.groupBy(*by, _BKT)
                   .agg(edge(F.struct(F.col(_T), F.col(_PAY))).alias("__edge"))
                   .select(*by, _BKT, F.lit(1).alias(_SIDE), F.col("__edge").getField(_PAY)
                           .alias("__carry_src")))
        l_buckets = (matched.where(F.col(_T).isNotNull()).select(*by, _BKT).distinct()
                     .select(*by, _BKT, F.lit(0).alias(_SIDE),
                             F.lit(None).cast(r.schema[_PAY].dataType).alias("__carry_src")))
        b_order = F.col(_BKT).desc() if forward else F.col(_BKT).asc()
        wb = (Window.partitionBy(*by).orderBy(b_order, F.col(_SIDE).asc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        carry = (l_buckets.unionByName(r_edges)
                 .withColumn("__carry", F.last("__carry_src", ignorenulls=True).over(wb))
                 .where(F.col(_SIDE) == 0)
                 .select(*by, _BKT, "__carry"))
        matched = (matched.join(carry, on=[*by, _BKT], how="left")
                   .withColumn("__asof_match", F.coalesce("__asof_match", "__carry")))

    # A left row with a NULL time or key gets no match.
    valid = F.col(_T).isNotNull()
    for k in by:
        valid = valid & F.col(k).isNotNull()
    match = F.when(valid, F.col("__asof_match"))
    result = matched.select(*[F.col(c) for c in left_cols],
                            *[match.getField(n).alias(n) for n in out_names],
                            match.getField("__m").alias("__asof_hit"))
    if not keep_misses:
        result = result.where(F.col("__asof_hit").isNotNull())
    return result.drop("__asof_hit")
