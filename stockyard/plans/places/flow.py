"""How items flow between types of storage place, and how long until they leave storage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.lookup import lookup
from stockyard.functions.time import epoch_seconds, seconds_between
from stockyard.operators.ordered import next_in_order

DAY = 86_400


def storage_stays(item_places: DataFrame) -> DataFrame:
    """``item_id, mx, dt, next_mx, next_dt``: every unbroken stay of an item in one place.

    Cancelled moves do not count. Of several moves in one second the one to the greatest place
    counts, and a move to the place where the item already is changes nothing. A move to place
    0 takes the item out of storage, which is a stay of its own. The last stay has no next place.
    """
    item, day = ["item_id"], F.floor(epoch_seconds("dt") / DAY)
    moves = (item_places.where("isdeleted = 0 AND item_id > 0")
             .groupBy("item_id", "dt").agg(F.max("mx").alias("mx")))
    steps = next_in_order(moves, item, ["dt"], day, {"dt": "next_dt", "mx": "next_mx"})
    first = moves.groupBy("item_id").agg(F.min(F.struct("dt", "mx")).alias("m")).select("item_id", "m.*")
    arrivals = first.unionByName(steps.where("next_mx != mx").select(
        "item_id", F.col("next_dt").alias("dt"), F.col("next_mx").alias("mx")))
    return next_in_order(arrivals, item, ["dt"], day, {"dt": "next_dt", "mx": "next_mx"})


def exit_times(moves: list[tuple[int, int | None, int, int]]) -> dict[int, float]:
    """Expected seconds from arrival until an item is outside, for each type that leads there.

    ``moves`` holds, for each pair of types (``None``: outside), the number of stays and their
    total seconds. The expected times E solve ``E(a) = mean(stay + E(next))``. Moves to types
    from which nothing gets outside are left out.
    """
    leads = {None}
    while more := {a for a, b, _, _ in moves if b in leads} - leads:
        leads |= more
    types = sorted(leads - {None})
    at = {t: i for i, t in enumerate(types)}
    total, seconds = np.zeros(len(types)), np.zeros(len(types))
    onward = np.zeros((len(types), len(types)))
    for a, b, stays, length in moves:
        if a in leads and b in leads:
            total[at[a]] += stays
            seconds[at[a]] += length
            if b is not None:
                onward[at[a], at[b]] += stays
    return dict(zip(types, np.linalg.solve(np.diag(total) - onward, seconds).tolist()))


def storage_flow(item_places: DataFrame, dim_place: DataFrame,
                 dim_place_rows: int | None = None) -> DataFrame:
    """Ended stays for each pair of place types, and each type's expected time to the exit.

    ``to_type`` is NULL for items that leave storage. Stays are summed up by pair of places
    before types are looked up. Types are a short list of codes, so only their small table of
    moves reaches the Spark driver, where the expected times are solved.
    """
    pairs = (storage_stays(item_places).where("mx != 0 AND next_mx IS NOT NULL")
             .groupBy("mx", "next_mx")
             .agg(F.count("*").alias("moves"), F.sum(seconds_between("dt", "next_dt")).alias("seconds")))
    for place, kind in (("mx", "from_type"), ("next_mx", "to_type")):
        pairs = lookup(pairs, dim_place, place, "mx", {"mx_type_id": kind}, rows=dim_place_rows)
    flow = (pairs.withColumn("to_type", F.when(F.col("next_mx") != 0, F.col("to_type")))
            .groupBy("from_type", "to_type")
            .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds")))
    rows = [tuple(r) for r in flow.collect()]
    ended: dict[int, int] = {}
    for a, _, stays, _ in rows:
        ended[a] = ended.get(a, 0) + stays
    left = exit_times(rows)
    return item_places.sparkSession.createDataFrame(
        [(a, b, stays, stays / ended[a], length / stays, left.get(a)) for a, b, stays, length in rows],
        "from_type long, to_type long, moves long, share double, mean_seconds double, exit_seconds double")
