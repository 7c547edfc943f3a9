"""Live positions without recent activity, to find stuck orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import seconds_between
from stockyard.plans.orders.stages import (DEFAULT_RULES, OrderInputs, StageRules,
                                           plan_order_stages)


def idle_positions(inputs: OrderInputs, rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """How long nothing was recorded about each live position or its item.

    ``last_log`` names the log of the latest record (at equal times the alphabetically first
    one). Idle time counts up to the latest record of any log, so a stopped feed does not make
    every position look stuck.
    """
    plan = plan_order_stages(inputs, rules)
    # Reverse alphabetical order, so that the greatest struct has the first name.
    logs = {"order_log": inputs.order_log, "operations": inputs.operations,
            "item_states": inputs.item_states, "item_places": inputs.item_places}
    order = {name: i for i, name in enumerate(logs)}
    touched, ends = None, None
    for name, log in logs.items():
        end = log.agg(F.max("dt").alias("dt"))
        ends = end if ends is None else ends.unionByName(end)
        if name == "order_log":
            continue
        rows = log.where("isdeleted = 0") if name == "item_places" else log
        rows = rows.select("item_id", *[(F.col("dt") if other == name else
                                         F.lit(None).cast("timestamp_ntz")).alias(other)
                                        for other in logs if other != "order_log"])
        touched = rows if touched is None else touched.unionByName(rows)
    # Plain maxima, one for each log, are kept in a hash table: no log is sorted, and what a
    # task holds grows with its items and not with their rows.
    by_item = touched.groupBy("item_id").agg(*[F.max(c).alias(c) for c in touched.columns[1:]])
    by_item = by_item.select("item_id", F.greatest(*[
        F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("dt"), F.lit(order[c]).alias("log")))
        for c in touched.columns[1:]]).alias("item_last"))
    now = F.lit(ends.agg(F.max("dt")).first()[0]).cast("timestamp_ntz")
    last = F.greatest(F.struct("dt", F.lit(order["order_log"]).alias("log")), "item_last")
    return (plan.pwp.join(by_item, "item_id", "left")
            .join(plan.report.select("position_id", "stage"), "position_id", "left")
            .withColumn("last", last)
            .select("position_id", "item_id", "mx", "stage", F.col("last.dt").alias("last_dt"),
                    F.get(F.array(*map(F.lit, logs)), F.col("last.log")).alias("last_log"),
                    seconds_between("last.dt", now).alias("idle_seconds")))
