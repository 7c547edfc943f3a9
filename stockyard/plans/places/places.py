"""Storage-place analyses: occupancy, moves, and where/what an item was at each operation.

Place moves are skewed (a few places take many moves). Counts are reduced
per place before the place dictionary is joined, and the dictionary is
broadcast only when its checked row count is under the broadcast bound
(otherwise a shuffle join that adaptive execution may split on hot places).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.lookup import lookup
from stockyard.operators.asof import asof_join
from stockyard.plans.orders.stages import item_last_place

DAY = 86_400
OPERATION_COLUMNS = ["item_id", "employee_id", "prodtype_id", "dt"]


def _valid_moves(item_places: DataFrame) -> DataFrame:
    return item_places.where((F.col("isdeleted") == 0) & (F.col("mx") != 0))


def place_occupancy(item_places: DataFrame, dim_place: DataFrame,
                    dim_place_rows: int | None = None) -> DataFrame:
    """Items whose current place is each ``mx``, with the place type (0 if unknown)."""
    current = item_last_place(item_places).where(F.col("item_id") > 0)
    per_place = current.groupBy("mx").agg(F.count(F.lit(1)).alias("items"))
    typed = lookup(per_place, dim_place, "mx", "mx", {"mx_type_id": "mx_type_id"}, default=0,
                   rows=dim_place_rows)
    return typed.select("mx", "mx_type_id", "items")


def place_type_item_counts(item_places: DataFrame, dim_place: DataFrame,
                           dim_place_rows: int | None = None) -> DataFrame:
    """Items and occupied places per place type."""
    occ = place_occupancy(item_places, dim_place, dim_place_rows)
    return (occ.groupBy("mx_type_id")
            .agg(F.sum("items").cast("long").alias("items"),
                 F.count(F.lit(1)).alias("places")))


def item_moves_per_day(item_places: DataFrame, dim_place: DataFrame,
                       dim_place_rows: int | None = None) -> DataFrame:
    """Valid moves and distinct items per day and place type."""
    per_place = (_valid_moves(item_places)
                 .groupBy(F.to_date("dt").alias("day"), "mx", "item_id")
                 .agg(F.count(F.lit(1)).alias("_n")))
    typed = lookup(per_place, dim_place, "mx", "mx", {"mx_type_id": "mx_type_id"}, default=0,
                   rows=dim_place_rows)
    return (typed.groupBy("day", "mx_type_id")
            .agg(F.sum("_n").cast("long").alias("moves"),
                 F.count_distinct("item_id").alias("items")))


def item_place_at_operation(operations: DataFrame, item_places: DataFrame,
                            bucket_seconds: int = DAY) -> DataFrame:
    """Each item operation with the item's place just before it (latest valid move)."""
    ops = operations.where(F.col("item_id") > 0).select(*OPERATION_COLUMNS)
    moves = _valid_moves(item_places).select("item_id", "mx", "dt")
    out = asof_join(ops, moves, ["item_id"], "dt", "dt", {"mx": "mx", "dt": "place_dt"},
                    direction="backward", strict=True, bucket_seconds=bucket_seconds)
    return out.select(*OPERATION_COLUMNS, "mx", "place_dt")


def item_state_at_operation(operations: DataFrame, item_states: DataFrame,
                            bucket_seconds: int = DAY) -> DataFrame:
    """Each item operation with the item's state just before it, as stored."""
    ops = operations.where(F.col("item_id") > 0).select(*OPERATION_COLUMNS)
    states = item_states.where(F.col("state_id").isNotNull()).select("item_id", "state_id", "dt")
    out = asof_join(ops, states, ["item_id"], "dt", "dt",
                    {"state_id": "state_id", "dt": "state_dt"},
                    direction="backward", strict=True, bucket_seconds=bucket_seconds)
    return out.select(*OPERATION_COLUMNS, "state_id", "state_dt")
