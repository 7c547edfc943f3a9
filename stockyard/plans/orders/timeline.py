"""Everything recorded about every item in one numbered history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import epoch_seconds
from stockyard.operators.ordered import sums_before
from stockyard.plans.orders.stages import OrderInputs

DAY = 86_400
#: The column of each log that says what happened.
CODES = {"order_log": "status_id", "item_places": "mx", "item_states": "state_id",
         "operations": "prodtype_id"}


def item_timeline(inputs: OrderInputs) -> DataFrame:
    """``item_id, event_no, dt, log, code, position_id, employee_id`` for every event of an item.

    Repeated rows are one event and cancelled moves are none. An item's events are numbered
    from 1 by time, then log, code, position and employee, with nulls first. An order row
    belongs to the item that it names. Items with very long histories are numbered day by day.
    """
    none = F.lit(None).cast("long")
    events = []
    for log, code in CODES.items():
        rows = getattr(inputs, log).where("item_id > 0")
        if log == "item_places":
            rows = rows.where("isdeleted = 0")
        events.append(rows.select(
            "item_id", "dt", F.lit(log).alias("log"), F.col(code).cast("string").alias("code"),
            (F.col("position_id") if log == "order_log" else none).alias("position_id"),
            (F.col("employee_id") if log == "operations" else none).alias("employee_id")))
    distinct = reduce(DataFrame.unionByName, events).distinct().withColumn("one", F.lit(1))
    numbered = sums_before(distinct, ["item_id"], ["dt", "log", "code", "position_id", "employee_id"],
                           F.floor(epoch_seconds("dt") / DAY), {"one": "earlier"})
    return numbered.select("item_id", (F.col("earlier") + 1).alias("event_no"), "dt", "log", "code",
                           "position_id", "employee_id")
