"""Places where old stock is left behind: items that leave before earlier arrivals do."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockyard.functions.time import epoch_seconds
from stockyard.operators.ordered import max_before, sums_before
from stockyard.plans.places.flow import storage_stays
from stockyard.session import materialize

DAY = 86_400
#: Stays of a place are numbered by arrival. Numbers are compared digit by digit, in base 8.
BITS = 3
#: The last digits are compared together, in blocks of 512 stays.
BLOCK_DIGITS = 3
BLOCK = 1 << BITS * BLOCK_DIGITS
#: Stands for the end of a stay that has not ended.
OPEN = 1 << 33


@F.pandas_udf(LongType())
def _pairs_in_block(begin: pd.Series, end: pd.Series, n: pd.Series) -> pd.Series:
    """Pairs of stays in each block of which the later-begun one ended first."""
    return pd.Series([int(k @ ((b[:, None] < b) & (e[:, None] > e)) @ k)
                      for b, e, k in zip(begin, end, n)], dtype="int64")


def _pairs_between_blocks(numbered: DataFrame) -> DataFrame:
    """``mx, breaks``: the same pairs among stays of different blocks of one place.

    Two numbers are in order if, at the first digit where they differ, the earlier one has the
    smaller digit. So for each digit position, stays with equal leading digits form a group,
    and running counts for each digit, from the latest end to the earliest, give the pairs
    decided there. Every pair is counted once, without being formed.
    """
    size = 1 << BITS
    top = F.expr(f"cast((length(bin(size - 1)) - 1) div {BITS} AS int)")
    digit = F.expr(f"shiftright(number, {BITS} * position) & {size - 1}")
    counts = [F.sum(F.when(F.col("digit") == d, F.col("n")).otherwise(0)).alias(f"n{d}")
              for d in range(size)]
    group = ["mx", "position", "leading"]
    cells = (numbered.withColumn("position", F.explode(F.sequence(F.lit(BLOCK_DIGITS), top)))
             .withColumns({"digit": digit,
                           "leading": F.expr(f"shiftright(number, {BITS} * (position + 1))")})
             .groupBy(*group, (-F.col("end")).alias("back")).agg(*counts))
    outlasting = sums_before(cells, group, ["back"], F.floor(F.col("back") / DAY),
                             {f"n{d}": f"before{d}" for d in range(size - 1)})
    pairs = [F.col(f"n{d}") * reduce(add, (F.col(f"before{e}") for e in range(d)))
             for d in range(1, size)]
    return outlasting.groupBy("mx").agg(F.sum(reduce(add, pairs)).alias("breaks"))


def _overtakings(stays: DataFrame) -> DataFrame:
    """``mx, breaks``: pairs of stays in one place of which the later-begun one ended first.

    Most places have few stays, which are compared in one block. Only the stays of places with
    more are numbered and cut into blocks, so a busy place is spread over many tasks, and the
    work grows with the number of stays. Stays with the same begin and end are one row.
    """
    spans = stays.groupBy("mx", "begin", "end").agg(F.count("*").alias("n"))
    busy = spans.groupBy("mx").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    numbered = materialize(
        sums_before(spans.join(busy, "mx").withColumn("one", F.lit(1)), ["mx"], ["begin", "end"],
                    F.floor(F.col("begin") / DAY), {"one": "number"}).drop("one"), "numbered-stays")
    block = F.expr(f"shiftright(number, {BITS * BLOCK_DIGITS})").alias("block")
    columns = ["mx", "begin", "end", "n"]
    near = (spans.join(busy, "mx", "left_anti").select(*columns, F.lit(0).cast("long").alias("block"))
            .unionByName(numbered.select(*columns, block))
            .groupBy("mx", "block").agg(*[F.collect_list(c).alias(c) for c in columns[1:]])
            .select("mx", _pairs_in_block("begin", "end", "n").alias("breaks")))
    return (near.unionByName(_pairs_between_blocks(numbered))
            .groupBy("mx").agg(F.sum("breaks").alias("breaks")))


def storage_fifo_breaks(item_places: DataFrame) -> DataFrame:
    """``mx, stays, departures, early_departures, breaks`` for every place that held an item.

    A break is a pair of stays in one place: one began strictly later than the other and has
    ended, while the other ended strictly later still or has not ended. An early departure is
    an ended stay that is the later-begun one of at least one break. Stays are those of
    :func:`stockyard.plans.places.flow.storage_stays`.
    """
    stays = materialize(storage_stays(item_places).where("mx != 0").select(
        "mx", epoch_seconds("dt").alias("begin"),
        F.coalesce(epoch_seconds("next_dt"), F.lit(OPEN)).alias("end")), "stays")
    # The latest end among all stays that began earlier tells whether one outlasts this stay.
    arrivals = max_before(stays.groupBy("mx", "begin").agg(F.max("end").alias("last_end")), ["mx"],
                          "begin", "last_end", F.floor(F.col("begin") / DAY), "outlasted_by")
    ended = F.col("end") < OPEN
    return (stays.join(arrivals.select("mx", "begin", "outlasted_by"), ["mx", "begin"])
            .groupBy("mx").agg(F.count("*").alias("stays"), F.count_if(ended).alias("departures"),
                               F.count_if(ended & (F.col("outlasted_by") > F.col("end")))
                               .alias("early_departures"))
            .join(_overtakings(stays), "mx"))
