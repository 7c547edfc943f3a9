"""Equi-joins that spread frequent keys over many tasks.

A shuffled join sends all rows of one key to one task. Here the frequent keys of the left
side are found from counts. Their left rows are dealt to numbered parts by a hash, the
matching right rows are copied to every part, and all other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is split if it holds more than this share of the left rows, so at most 1000 are.
SHARE = 0.001
#: Keys with fewer rows are never worth splitting.
LEAST_ROWS = 10_000
_PART, _PARTS = "__part", "__parts"


def spread_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                spread: Sequence[str], how: str = "inner", counts: DataFrame | None = None,
                least_rows: int = LEAST_ROWS) -> DataFrame:
    """``left.join(right, on, how)`` without a hot task, for every join that keeps left rows only.

    ``spread`` names columns of ``left`` that tell the rows of one key apart; a hash of them
    picks the part, so a task that is run again deals its rows the same way. ``counts`` may
    hold the number of left rows of each key (``on``, ``n``) if that is already known; keys
    it lacks count as rare. Rows without a key match nothing and are spread as well.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the right rows of split keys")
    on = [on] if isinstance(on, str) else list(on)
    if counts is None:
        counts = left.groupBy(*on).agg(F.count("*").alias("n"))
    limit = max((counts.agg(F.sum("n")).first()[0] or 0) * SHARE, least_rows)
    unknown = reduce(or_, (F.col(c).isNull() for c in on))
    hot = counts.where((F.col("n") > limit) & ~unknown).select(
        *on, F.ceil(F.col("n") / limit).cast("int").alias(_PARTS))
    hot = left.sparkSession.createDataFrame(hot.collect(), hot.schema)
    dice = F.xxhash64(*spread)
    part = F.when(unknown, F.pmod(dice, F.lit(int(1 / SHARE)))).otherwise(
        F.coalesce(F.pmod(dice, F.col(_PARTS)), F.lit(0)))
    dealt = left.join(F.broadcast(hot), on, "left").withColumn(_PART, part.cast("int"))
    copied = right.join(F.broadcast(hot), on, "left").withColumn(
        _PART, F.explode(F.sequence(F.lit(0), F.coalesce(_PARTS, F.lit(1)) - 1)))
    return dealt.drop(_PARTS).join(copied.drop(_PARTS), [*on, _PART], how).drop(_PART)
