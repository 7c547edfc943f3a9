"""Long-shift alerts opened and closed by each delivery of turnstile passes.

Passes reach the store in blocks of six hours. After each block the alerts are the shifts that
have been open 15 to 22 hours, judged by all passes delivered so far and at the latest of them.
An open shift began with its employee's last pass, so whether there is an alert depends on that
pass, on the one before it and on the time. Both passes are kept for every employee as the
stream's state; a late row changes them like any other. A micro-batch may hold many blocks and
handles them in one job.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from stockyard.functions.time import EPOCH, epoch_seconds, hour_diff, hour_number, ts_literal
from stockyard.plans.shifts.shifts import DEFAULT_SHIFT_RULES, ShiftRules
from stockyard.sinks.files import is_dir
from stockyard.streaming.keyed import KeyedTableSink

BLOCK_HOURS = 6
_PASS = StructType([StructField("dt", TimestampNTZType()), StructField("is_in", IntegerType()),
                    StructField("office", LongType())])
#: The two latest passes of an employee. ``office`` is negative, so that of several entries in
#: one second the greatest struct has the smallest office.
STATE = StructType([StructField("employee_id", LongType()), StructField("last", _PASS),
                    StructField("before", _PASS)])
CHANGES = StructType([
    StructField("batch_start", TimestampNTZType()), StructField("employee_id", LongType()),
    StructField("dt_smena_start", TimestampNTZType()), StructField("office_id", LongType()),
    StructField("change", StringType())])


def block_number() -> Column:
    return F.floor(epoch_seconds("load_dt") / (BLOCK_HOURS * 3600)).alias("block")


def last_passes(passes: DataFrame, state: DataFrame) -> DataFrame:
    """The two latest passes of each employee after every block that has passes of theirs.

    ``state`` counts as a block before all others, with number NULL. Passes of one second are
    one pass, an entry if any of them is. The pass before the last is the greatest of those that
    were overtaken: the second of a block, or the loser when a block meets what was known.
    """
    moment = F.struct("dt", F.col("is_in").cast("int").alias("is_in"),
                      F.when(F.col("is_in") == 1, -F.col("office_id")).alias("office"))
    seconds = (passes.where("employee_id IS NOT NULL AND dt IS NOT NULL")
               .groupBy("employee_id", block_number(), "dt").agg(F.max(moment).alias("pass")))
    two = (seconds.groupBy("employee_id", "block").agg(F.max_by("pass", "dt").alias("last"))
           .join(seconds, ["employee_id", "block"])
           .groupBy("employee_id", "block", "last")
           .agg(F.max(F.when(F.col("dt") < F.col("last.dt"), F.col("pass"))).alias("before")))
    known = state.select("employee_id", F.lit(None).cast("long").alias("block"), "last", "before")
    # No employee has more rows than there are blocks.
    order = Window.partitionBy("employee_id").orderBy("block")
    met = (known.unionByName(two)
           .withColumn("top", F.max("last").over(order))
           .withColumn("old", F.lag("top").over(order)))
    loser = F.when(F.col("old.dt") != F.col("last.dt"), F.least("old", "last"))
    return (met.withColumn("before", F.max(F.greatest("before", loser)).over(order))
            .select("employee_id", "block", F.col("top").alias("last"), "before"))


def alert_changes(after: DataFrame, times: list[tuple], rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Alerts opened and closed at each block, from the rows of :func:`last_passes`.

    ``times`` lists ``(block, latest pass so far)`` in order. Its first entry stands for the
    state before these blocks (number None) and reports no changes.
    """
    hours = [(t - EPOCH) // dt.timedelta(hours=1) for _, t in times]
    # One literal each, however many blocks there are.
    blocks, clock = (F.from_json(F.lit(json.dumps(v)), "array<bigint>")
                     for v in ([b for b, _ in times], hours))

    def first_at(hour: Column) -> Column:
        """Place in ``times`` of the first block with the clock at ``hour`` or later."""
        return F.size(F.filter(clock, lambda h: h < hour))

    order = Window.partitionBy("employee_id").orderBy("block")
    place = F.when(F.col("block").isNull(), 0).otherwise(F.array_position(blocks, F.col("block")) - 1)
    gap = hour_diff("before.dt", "last.dt")
    starts = (F.col("last.is_in") == 1) & (
        F.col("before").isNull() | (gap > F.when(F.col("before.is_in") == 1, rules.gap_after_entry_h)
                                    .otherwise(rules.gap_after_exit_h)))
    began = hour_number("last.dt")
    alerts = (after.withColumn("place", place.cast("int"))
              .withColumn("next", F.coalesce(F.lead("place").over(order), F.lit(len(times))))
              .where(starts)
              .withColumn("opened", F.greatest("place", first_at(began + rules.min_open_h)))
              .withColumn("closed", F.least("next", first_at(began + rules.max_open_h + 1)))
              .where("opened < closed"))
    # An alert that stands when new passes arrive and still stands after them has not changed.
    changes = (alerts.select("employee_id", F.col("last.dt").alias("dt_smena_start"),
                             (-F.col("last.office")).alias("office_id"),
                             F.explode(F.array(F.struct(F.col("opened").alias("place"), F.lit(1).alias("step")),
                                               F.struct(F.col("closed").alias("place"), F.lit(-1).alias("step"))))
                             .alias("c"))
               .groupBy("employee_id", "dt_smena_start", "c.place")
               .agg(F.sum("c.step").alias("step"), F.max("office_id").alias("office_id"))
               .where((F.col("step") != 0) & F.col("place").between(1, len(times) - 1)))
    start = F.timestamp_add("HOUR", F.get(blocks, F.col("place")) * BLOCK_HOURS, ts_literal(EPOCH))
    return changes.select(start.alias("batch_start"), "employee_id", "dt_smena_start", "office_id",
                          F.when(F.col("step") > 0, "opened").otherwise("closed").alias("change"))


class AlertChangeSink:
    """``foreachBatch`` sink that appends each block's changes to the alert log.

    Everything a micro-batch writes depends on its rows and on the state before it, and stands
    under its batch id. One that runs again after a stop writes the same rows, which readers of
    the log take once. A block must not be split over micro-batches.
    """

    def __init__(self, home: str, rules: ShiftRules = DEFAULT_SHIFT_RULES):
        self.log, self.rules = f"{home}/log", rules
        self.state = KeyedTableSink(f"{home}/state", ["employee_id"], STATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = self.state.current(spark, before=batch_id)
        latest = state.agg(F.max("last.dt")).first()[0] or EPOCH
        times = [(None, latest)]
        # One row for each block of six hours.
        for block, end in batch.groupBy(block_number()).agg(F.max("dt")).sort("block").collect():
            times.append((block, max(end, times[-1][1])))
        after = last_passes(batch, state)
        (alert_changes(after, times, self.rules).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch").parquet(self.log))
        # Both passes only move forward, so the greatest values are the newest.
        self.state(after.groupBy("employee_id").agg(F.max_by(F.struct("last", "before"), F.coalesce(
            "block", F.lit(-1))).alias("s")).select("employee_id", "s.*"), batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        if not is_dir(spark, self.log):
            return spark.createDataFrame([], CHANGES)
        return spark.read.schema(CHANGES).parquet(self.log).distinct()
