"""Turnstile pass analyses over the whole pass history.

Pairing passes (previous or next pass of the same employee) uses the
bucketed as-of join, so an employee with an unusually large number of
passes (a shared badge, a faulty gate) is spread over day buckets instead of
being sorted in one task. Everything else is a single aggregation with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import seconds_between, truncate_to
from stockyard.operators.asof import asof_join
from stockyard.operators.latest import arg_max

DAY = 86_400
PASS_COLUMNS = ["employee_id", "office_id", "dt", "is_in"]


def previous_pass(turnstile: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Every pass with the employee's latest pass strictly before it (any office).

    When an entry and an exit share that earlier second, ``prev_is_in`` is 1.
    """
    rows = turnstile.select(*PASS_COLUMNS)
    out = asof_join(rows, rows, ["employee_id"], "dt", "dt",
                    {"dt": "prev_dt", "is_in": "prev_is_in"}, direction="backward",
                    strict=True, bucket_seconds=bucket_seconds)
    return out.select(*PASS_COLUMNS, "prev_dt", F.col("prev_is_in").cast("int").alias("prev_is_in"))


def pass_seconds(turnstile: DataFrame) -> DataFrame:
    """One row per employee and second with a pass, flagging whether an exit is among them."""
    return (turnstile.where(F.col("employee_id").isNotNull() & F.col("dt").isNotNull())
            .groupBy("employee_id", "dt")
            .agg(F.max(F.col("is_in") == 0).alias("has_exit")))


def next_pass(turnstile: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Every entry with the time of the employee's next pass and whether it holds an exit."""
    entries = turnstile.where(F.col("is_in") == 1).select("employee_id", "office_id", "dt")
    out = asof_join(entries, pass_seconds(turnstile), ["employee_id"], "dt", "dt",
                    {"dt": "next_dt", "has_exit": "next_has_exit"}, direction="forward",
                    strict=True, bucket_seconds=bucket_seconds)
    return out.select("employee_id", "office_id", "dt", "next_dt",
                      F.when(F.col("next_dt").isNotNull(), F.col("next_has_exit"))
                      .alias("next_has_exit"))


def unpaired_entries(turnstile: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Entries with no later pass, or whose next pass holds no exit (forgotten exits)."""
    nxt = next_pass(turnstile, bucket_seconds)
    return (nxt.where(F.col("next_dt").isNull() | ~F.col("next_has_exit"))
            .select("employee_id", "office_id", "dt", "next_dt"))


def employee_last_event(turnstile: DataFrame) -> DataFrame:
    """Latest pass per employee; an entry wins a tie with an exit in the same second."""
    agg = (turnstile.groupBy("employee_id")
           .agg(arg_max(["office_id"], ["dt", "is_in"]).alias("_l"),
                F.count(F.lit(1)).alias("passes")))
    return agg.select("employee_id", F.col("_l.dt").alias("last_dt"),
                      F.col("_l.is_in").cast("int").alias("last_is_in"),
                      F.col("_l.office_id").alias("last_office_id"), "passes")


def employee_daily_presence(turnstile: DataFrame) -> DataFrame:
    """First entry, last exit, passes and offices per employee and calendar day."""
    return (turnstile.groupBy("employee_id", F.to_date("dt").alias("day"))
            .agg(F.min(F.when(F.col("is_in") == 1, F.col("dt"))).alias("first_in"),
                 F.max(F.when(F.col("is_in") == 0, F.col("dt"))).alias("last_out"),
                 F.count(F.lit(1)).alias("passes"),
                 F.count_distinct("office_id").alias("offices")))


def office_hourly_traffic(turnstile: DataFrame) -> DataFrame:
    """Distinct employees, entries and exits per office and clock hour."""
    return (turnstile.groupBy("office_id", truncate_to("dt", "HOUR").alias("hour"))
            .agg(F.count_distinct("employee_id").alias("employees"),
                 F.count(F.when(F.col("is_in") == 1, 1)).alias("entries"),
                 F.count(F.when(F.col("is_in") == 0, 1)).alias("exits")))


def duplicate_swipes(turnstile: DataFrame, window_seconds: int = 5,
                     bucket_seconds: int = DAY) -> DataFrame:
    """Seconds with repeated passes of one employee and direction, or following one
    within ``window_seconds`` seconds.

    Passes are first grouped per (employee, direction, second); the previous
    group comes from the bucketed as-of join, so a busy badge is never
    sorted in one task.
    """
    groups = (turnstile.groupBy("employee_id", "is_in", "dt")
              .agg(F.count(F.lit(1)).alias("passes")))
    with_prev = asof_join(groups, groups.select("employee_id", "is_in", "dt"),
                          ["employee_id", "is_in"], "dt", "dt", {"dt": "_prev_dt"},
                          direction="backward", strict=True, bucket_seconds=bucket_seconds)
    gap = seconds_between("_prev_dt", "dt")
    near = gap.between(1, window_seconds)
    return (with_prev.where((F.col("passes") >= 2) | (F.col("_prev_dt").isNotNull() & near))
            .select("employee_id", "is_in", "dt", "passes",
                    F.when(near, gap).cast("long").alias("gap_seconds")))
