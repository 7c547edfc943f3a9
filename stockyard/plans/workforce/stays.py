"""Time that employees spend inside, from their turnstile passes.

An entry lasts until the same employee's next pass. Passes of one second count as one, which
is an entry if any of them is, and holds an exit if any of them is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.time import (epoch_seconds, hour_diff, hour_number, hour_start,
                                      seconds_between)
from stockyard.operators.asof import asof_join
from stockyard.operators.ordered import next_in_order

DAY = 86_400
#: Longest time inside, in clock hours, that is believed without another pass.
MAX_HOURS = 22


def entries(turnstile: DataFrame) -> DataFrame:
    """``employee_id, dt, office_id, next_dt, next_exit``: every second with an entry, and the
    employee's next pass."""
    is_in = F.col("is_in") == 1
    passes = (turnstile.where("employee_id IS NOT NULL AND dt IS NOT NULL")
              .groupBy("employee_id", "dt")
              .agg(F.max(is_in).alias("entry"), F.max(F.col("is_in") == 0).alias("exit"),
                   F.min(F.when(is_in, F.col("office_id"))).alias("office_id")))
    day = F.floor(epoch_seconds("dt") / DAY)
    return (next_in_order(passes, ["employee_id"], ["dt"], day, {"dt": "next_dt", "exit": "next_exit"})
            .where("entry").drop("entry", "exit"))


def timesheet(turnstile: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """Seconds inside and number of stays for every employee and calendar day.

    A stay is an entry whose next pass holds an exit at most ``max_hours`` clock hours later;
    stays are split at midnight.
    """
    stays = entries(turnstile).where(
        F.col("next_exit") & (hour_diff("dt", "next_dt") <= max_hours))
    midnight = F.col("day").cast("timestamp_ntz")
    begin = F.greatest("dt", midnight)
    end = F.least("next_dt", midnight + F.expr("INTERVAL 1 DAY"))
    return (stays.withColumn("day", F.explode(F.sequence(F.to_date("dt"), F.to_date("next_dt"))))
            .select("employee_id", "day", seconds_between(begin, end).alias("seconds"))
            .where("seconds > 0").groupBy("employee_id", "day")
            .agg(F.sum("seconds").alias("inside_seconds"), F.count("*").alias("stays")))


def occupancy(turnstile: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """People inside each office at every full hour, from the first pass to the latest.

    A person is where their latest pass, at any office, was an entry at most ``max_hours``
    earlier. Each entry adds one person at its first full hour and takes one away after its
    last; running sums of these changes fill the hours between them.
    """
    latest = turnstile.agg(F.max("dt")).first()[0]
    second = epoch_seconds("dt")
    first = F.ceil(second / 3600)
    last = F.least(F.floor((second + max_hours * 3600) / 3600),
                   F.ceil(epoch_seconds("next_dt") / 3600) - 1,
                   hour_number(F.lit(latest).cast("timestamp_ntz")))
    changes = (entries(turnstile).select("office_id", first.alias("first"), last.alias("last"))
               .where("first <= last")
               .select("office_id", F.explode(F.array(
                   F.struct(F.col("first").alias("hour"), F.lit(1).alias("people")),
                   F.struct((F.col("last") + 1).alias("hour"), F.lit(-1).alias("people")))).alias("c"))
               .groupBy("office_id", "c.hour").agg(F.sum("c.people").alias("people")))
    # One row an office and hour at most.
    order = Window.partitionBy("office_id").orderBy("hour")
    return (changes.select("office_id", "hour", F.sum("people").over(order).alias("people"),
                           F.lead("hour").over(order).alias("until"))
            .where("people > 0")
            .select(F.explode(F.sequence("hour", F.col("until") - 1)).alias("hour"),
                    "office_id", "people")
            .withColumn("hour", hour_start("hour")))


def workload(turnstile: DataFrame, operations: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """``hour, office_id, operations, employees``: work done in each office per clock hour.

    An operation belongs to the office where its employee was inside: their latest pass up to
    that second, at any office, is an entry at most ``max_hours`` clock hours earlier. Other
    work, such as that of automated accounts, has no office and forms a group of its own.
    Operations are summed for each employee and second first, so an account that does a large
    share of all work costs no more than a row a second.
    """
    is_in = F.col("is_in") == 1
    passes = turnstile.groupBy("employee_id", "dt").agg(
        F.max(is_in).alias("entry"), F.min(F.when(is_in, F.col("office_id"))).alias("office_id"))
    work = operations.groupBy("employee_id", "dt").agg(F.count("*").alias("n"))
    placed = asof_join(work, passes, "employee_id", "dt", "dt",
                       {"dt": "pass_dt", "entry": "entry", "office_id": "office_id"},
                       strict=False, bucket_seconds=DAY)
    inside = F.col("entry") & (hour_diff("pass_dt", "dt") <= max_hours)
    return (placed.groupBy(hour_number("dt").alias("hour"),
                           F.when(inside, F.col("office_id")).alias("office_id"))
            .agg(F.sum("n").alias("operations"),
                 F.count_distinct(F.when(F.col("employee_id") != 0, F.col("employee_id")))
                 .alias("employees"))
            .withColumn("hour", hour_start("hour")))
