"""Sequences of operation types that many items go through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 2**31 - 1


def frequent_operation_paths(operations: DataFrame, percent: float = 1) -> DataFrame:
    """Every path that at least ``percent`` of all items follow, with the number of such items.

    A path is two or more operation types, written ``1001>2001``. An item follows it if it had
    operations of these types in this order, each later than the one before; others may lie
    between. Types of one second are a set without order. An item counts once for a path. All
    paths are returned, so a low ``percent`` on varied work gives very many.
    """
    moments = (operations.where("item_id > 0").groupBy("item_id", "dt")
               .agg(F.collect_set("prodtype_id").alias("types")))
    items = moments.groupBy("item_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("dt", "types"))), lambda m: m["types"]).alias("sequence"))
    total = operations.where("item_id > 0").agg(F.count_distinct("item_id")).first()[0]
    # A little below the limit, so that rounding loses no path; the exact test follows.
    miner = PrefixSpan(minSupport=max(percent / 100 * (1 - 1e-9), 0.0), maxPatternLength=LONGEST)
    found = miner.findFrequentSequentialPatterns(items)
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return (found.where(single & (F.size("sequence") >= 2) & (F.col("freq") * 100 >= percent * total))
            .select(F.concat_ws(">", F.flatten("sequence").cast("array<string>")).alias("path"),
                    F.size("sequence").alias("length"), F.col("freq").alias("items")))
