"""Work shifts from turnstile passes, and the long-shift report built on them.

Shift rules over the passes of the last ``lookback_days`` before ``as_of``:

* An entry's previous event is the same employee's latest pass strictly
  before it (an entry and an exit in the same second: the entry counts).
* An entry starts a shift if it has no previous event, or the previous event
  is an exit more than ``gap_after_exit_h`` hours earlier, or an entry more
  than ``gap_after_entry_h`` hours earlier. Hours count clock-hour
  boundaries crossed.
* An employee's boundaries are the previous events of its starts and its
  last pass. A shift ends at the earliest boundary strictly after its start;
  none means it is still open.

Every step carries the run time in an ``as_of`` column and partitions by it,
so one job can compute many runs (a backfill) and a single run is simply a
batch of one. Both shift steps are as-of joins per (run, employee), split
into day buckets so a very busy badge does not land in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.lookup import lookup, lookup_chain
from stockyard.functions.time import (epoch_seconds, hour_diff, minus_days, parse_ts,
                                      seconds_between, ts_literal)
from stockyard.operators.asof import asof_join
from stockyard.operators.ordered import next_in_order
from stockyard.session import ensure_checkpoint_dir, materialize

DEFAULT_AS_OF = "2026-11-25 14:18:00"
DAY = 86_400
RUN = "as_of"


@dataclass(frozen=True)
class ShiftRules:
    lookback_days: int = 14
    gap_after_exit_h: int = 7
    gap_after_entry_h: int = 22
    min_open_h: int = 15
    max_open_h: int = 22
    operations_days: int = 5
    bucket_seconds: int = DAY


DEFAULT_SHIFT_RULES = ShiftRules()


def as_runs(as_of) -> list[_dt.datetime]:
    """One run time or a sequence of them, as a sorted list of datetimes."""
    if isinstance(as_of, (str, _dt.datetime)):
        return [parse_ts(as_of)]
    return sorted(parse_ts(a) for a in as_of)


def tag_runs(df: DataFrame, runs: Sequence[_dt.datetime], days: int, time_col: str = "dt") -> DataFrame:
    """Rows inside each run's window ``[as_of - days, as_of]``, one copy per run.

    The outer bounds are a plain filter on the raw column, so Parquet skips
    everything outside the batch before any copy is made.
    """
    runs = list(runs)
    t = F.col(time_col)
    lo, hi = minus_days(ts_literal(runs[0]), days), ts_literal(runs[-1])
    inside = df.where(t.between(lo, hi))
    if len(runs) == 1:
        return inside.withColumn(RUN, hi)
    arr = F.array(*[ts_literal(a) for a in runs])
    mine = F.filter(arr, lambda a: (t <= a) & (t >= a - F.expr(f"INTERVAL {int(days)} DAYS")))
    return inside.withColumn(RUN, F.explode(mine))


def rows_of_runs(df: DataFrame, who: DataFrame, days: int) -> DataFrame:
    """Rows inside the window of each run that ``who`` names for their employee, one copy per run.

    ``who`` holds ``as_of`` and ``employee_id``. Rows of other employees are never copied.
    """
    runs = who.groupBy("employee_id").agg(F.collect_set(RUN).alias("_runs"))
    inside = F.filter("_runs", lambda a: F.col("dt").between(minus_days(a, days), a))
    return df.join(runs, "employee_id").withColumn(RUN, F.explode(inside)).drop("_runs")


def previous_event(events: DataFrame, rows: DataFrame | None = None,
                   bucket_seconds: int | None = DAY, by=(RUN, "employee_id")) -> DataFrame:
    """Add ``prev_dt``/``prev_is_in``: the employee's latest pass strictly before each row."""
    rows = events if rows is None else rows
    return asof_join(rows, events, list(by), "dt", "dt",
                     {"dt": "prev_dt", "is_in": "prev_is_in"}, direction="backward",
                     strict=True, bucket_seconds=bucket_seconds)


def run_events(turnstile: DataFrame, as_of=DEFAULT_AS_OF,
               rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Passes inside each run's look-back window (repeated rows kept)."""
    return tag_runs(turnstile.select("employee_id", "office_id", "dt", "is_in"), as_runs(as_of),
                    rules.lookback_days)


def starts_from_events(events: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    entries = events.where(F.col("is_in") == 1)
    with_prev = previous_event(events, entries, rules.bucket_seconds)
    gap = hour_diff("prev_dt", "dt")
    starts = with_prev.where(
        F.col("prev_dt").isNull()
        | ((F.col("prev_is_in") == 0) & (gap > rules.gap_after_exit_h))
        | ((F.col("prev_is_in") == 1) & (gap > rules.gap_after_entry_h)))
    return starts.select(RUN, "employee_id", "office_id", F.col("dt").alias("dt_in"),
                         F.col("prev_dt").alias("dt_prev"),
                         F.col("prev_is_in").cast("int").alias("is_in_prev"))


def intervals_from(starts: DataFrame, events: DataFrame,
                   rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Close each start at the earliest boundary strictly after it."""
    boundaries = (starts.where(F.col("dt_prev").isNotNull())
                  .select(RUN, "employee_id", F.col("dt_prev").alias("b_dt"))
                  .unionByName(events.groupBy(RUN, "employee_id").agg(F.max("dt").alias("b_dt"))))
    ends = asof_join(starts, boundaries, [RUN, "employee_id"], "dt_in", "b_dt",
                     {"b_dt": "dt_smena_end"}, direction="forward", strict=True,
                     bucket_seconds=rules.bucket_seconds)
    return ends.select(RUN, "employee_id", "office_id", F.col("dt_in").alias("dt_smena_start"),
                       "dt_smena_end")


def shift_starts(turnstile: DataFrame, as_of=DEFAULT_AS_OF,
                 rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Entries that begin a shift, with the event before each (``as_of`` column kept)."""
    return starts_from_events(run_events(turnstile, as_of, rules), rules)


def shift_intervals(turnstile: DataFrame, as_of=DEFAULT_AS_OF,
                    rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Shifts of every employee in each run's window (end NULL when open)."""
    return intervals_from_events(run_events(turnstile, as_of, rules), rules)


def intervals_from_events(events: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Shifts of the given passes, which carry the run they belong to."""
    # Several steps read these passes; writing them once reads the turnstile log once.
    events = materialize(events, "passes")
    return intervals_from(starts_from_events(events, rules), events, rules)


def shift_history(turnstile: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Every shift of the whole pass history, with its exact length if an exit ended it.

    An employee's passes are cut into runs where two successive ones lie more than
    ``gap_after_exit_h`` clock hours apart (``gap_after_entry_h`` from an entry to an exit,
    which is time at work). A run that begins with an entry is a shift. So a forgotten exit
    ends its shift at the last pass, without a length, and never borrows a later exit.
    Passes of one second count as one: an entry if any of them is.
    """
    entry = F.coalesce(F.col("is_in") == 1, F.lit(False))
    passes = (turnstile.where(F.col("employee_id").isNotNull() & F.col("dt").isNotNull())
              .groupBy("employee_id", "dt")
              .agg(F.max(entry).alias("entry"),
                   F.min(F.when(entry, F.col("office_id"))).alias("office_id")))
    bucket = F.floor(epoch_seconds("dt") / F.lit(rules.bucket_seconds)).cast("long")
    paired = next_in_order(passes, ["employee_id"], ["dt"], bucket,
                           {"dt": "next_dt", "entry": "next_entry", "office_id": "next_office"})
    at_work = F.col("entry") & ~F.col("next_entry")
    longest = F.when(at_work, rules.gap_after_entry_h).otherwise(rules.gap_after_exit_h)
    last = paired.where(F.col("next_dt").isNull() | (hour_diff("dt", "next_dt") > longest))
    first = (passes.groupBy("employee_id").agg(F.min(F.struct("dt", "entry", "office_id")).alias("p"))
             .select("employee_id", "p.*")
             .unionByName(last.where(F.col("next_dt").isNotNull()).select(
                 "employee_id", F.col("next_dt").alias("dt"), F.col("next_entry").alias("entry"),
                 F.col("next_office").alias("office_id"))))
    shifts = asof_join(first.where("entry"), last, ["employee_id"], "dt", "dt",
                       {"dt": "last_pass_dt", "entry": "still_in"}, direction="forward",
                       strict=False, bucket_seconds=rules.bucket_seconds)
    return shifts.select(
        "employee_id", F.col("dt").alias("dt_smena_start"), "office_id", "last_pass_dt",
        (~F.col("still_in")).alias("ended_by_exit"),
        F.when(~F.col("still_in"), seconds_between("dt", "last_pass_dt")).cast("long")
        .alias("length_seconds"))


def latest_pass_times(turnstile: DataFrame, as_of, recent_days: int = 1,
                      loaded: bool = False) -> dict[_dt.datetime, _dt.datetime | None]:
    """Latest pass of anyone at or before each run time, over the whole history.

    The latest pass before a run normally lies in its last day, so the first
    aggregation reads only ``[first run - recent_days, last run]`` (Parquet
    skips everything older). A run with no pass in that range falls back to
    a scan of all history up to it. Either way one value per run reaches the
    Spark driver and folds into the plan as a literal. With ``loaded``, only passes that had
    reached the store by the run (``load_dt``) count.
    """
    runs = as_runs(as_of)
    seen = F.greatest("dt", "load_dt") if loaded else F.col("dt")

    def per_run(df: DataFrame, todo: list) -> dict:
        aggs = [F.max(F.when(seen <= ts_literal(a), F.col("dt"))).alias(f"r{i}")
                for i, a in enumerate(todo)]
        row = df.agg(*aggs).first()
        return {a: row[f"r{i}"] for i, a in enumerate(todo)}

    lo = runs[0] - _dt.timedelta(days=recent_days)
    recent = turnstile.where(F.col("dt").between(ts_literal(lo), ts_literal(runs[-1])))
    found = per_run(recent, runs)
    missing = [a for a, v in found.items() if v is None]
    if missing:
        older = turnstile.where(F.col("dt") <= ts_literal(missing[-1]))
        found.update(per_run(older, missing))
    return found


def _per_run(values: dict, dtype: str = "timestamp_ntz") -> Column:
    """A column holding ``values[as_of]`` for the row's run."""
    expr = F.lit(None).cast(dtype)
    for run, value in values.items():
        lit = ts_literal(value) if value is not None else F.lit(None).cast(dtype)
        expr = F.when(F.col(RUN) == ts_literal(run), lit).otherwise(expr)
    return expr


def open_shifts(intervals: DataFrame, latest: dict) -> DataFrame:
    """Open shifts with their age in clock hours up to the run's latest pass of anyone."""
    return (intervals.where(F.col("dt_smena_end").isNull())
            .select(RUN, "employee_id", "office_id", "dt_smena_start",
                    hour_diff("dt_smena_start", _per_run(latest)).alias("age_h")))


def employee_department_rollup(dim_employee: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Department and its two parent levels for every employee (0 when missing)."""
    base = dim_employee.select("employee_id",
                               F.coalesce("department_id", F.lit(0).cast("long")).alias("dept_id"))
    return lookup_chain(base, dim_department, "dept_id", "department_id", "parent_department_id",
                        ["parent_dept_id", "parent2_dept_id"], default=0)


def open_long_shifts(open_: DataFrame, rollup: DataFrame,
                     rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Open shifts aged ``min_open_h`` to ``max_open_h`` hours, with departments."""
    long_ = open_.where(F.col("age_h").between(rules.min_open_h, rules.max_open_h))
    joined = long_.join(rollup, "employee_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(RUN, "employee_id", "dt_smena_start", "office_id",
                         F.col("age_h").alias("diff_h"),
                         F.coalesce("dept_id", zero).alias("dept_id"),
                         F.coalesce("parent_dept_id", zero).alias("parent_dept_id"),
                         F.coalesce("parent2_dept_id", zero).alias("parent2_dept_id"))


def recent_operation_counts(operations: DataFrame, dim_prodtype: DataFrame, as_of=DEFAULT_AS_OF,
                            rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Operations per run, employee and type over the run's last ``operations_days`` days."""
    return count_operations(tag_runs(operations.select("employee_id", "prodtype_id", "dt")
                                     .where(F.col("employee_id").isNotNull()),
                                     as_runs(as_of), rules.operations_days), dim_prodtype)


def count_operations(ops: DataFrame, dim_prodtype: DataFrame) -> DataFrame:
    """Operations per run, employee and type."""
    counts = ops.groupBy(RUN, "employee_id", "prodtype_id").agg(F.count(F.lit(1)).alias("qty_opers"))
    counts = lookup(counts, dim_prodtype, "prodtype_id", "prodtype_id",
                    {"ProdTypePart_id": "ProdTypePart_id"}, default=0)
    return counts.select(RUN, "employee_id", "ProdTypePart_id", "prodtype_id", "qty_opers")


def shift_hours(start="dt_smena_start", end="dt_smena_end") -> Column:
    return hour_diff(start, end)


def avg_shift_duration(intervals: DataFrame) -> DataFrame:
    """Mean closed-shift length per run and employee, rounded half to even."""
    return (intervals.where(F.col("dt_smena_end").isNotNull())
            .groupBy(RUN, "employee_id")
            .agg(F.bround(F.avg(shift_hours()), 0).cast("double").alias("avg_smena_duration")))


def long_open_entries(turnstile: DataFrame, latest: dict,
                      rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """``as_of, employee_id`` where the employee's last pass before the run is an entry of the
    age of a long shift.

    A shift is open only if it started with the employee's last pass, so all open long shifts
    are among these. Each pass is looked at once for all runs, beside the next one.
    """
    known = {run: last for run, last in latest.items() if last is not None}
    if not known:
        return turnstile.select(F.col("dt").alias(RUN), "employee_id").limit(0)
    oldest = min(known.values()) - _dt.timedelta(hours=rules.max_open_h + 1)
    passes = (turnstile.where(F.col("dt").between(ts_literal(oldest), ts_literal(max(known)))
                              & F.col("employee_id").isNotNull())
              .groupBy("employee_id", "dt").agg(F.max(F.col("is_in") == 1).alias("entry")))
    bucket = F.floor(epoch_seconds("dt") / F.lit(rules.bucket_seconds)).cast("long")
    last = next_in_order(passes, ["employee_id"], ["dt"], bucket, {"dt": "next_dt"}).where(
        F.col("entry") & (F.col("next_dt").isNull()
                          | (hour_diff("dt", "next_dt") >= rules.min_open_h)))
    runs = F.array(*[F.struct(ts_literal(run).alias("run"), ts_literal(end).alias("latest"))
                     for run, end in known.items()])
    long_open = F.filter(runs, lambda r: (
        (F.col("dt") <= r["run"]) & (F.col("next_dt").isNull() | (F.col("next_dt") > r["run"]))
        & hour_diff("dt", r["latest"]).between(rules.min_open_h, rules.max_open_h)))
    return last.select(F.explode(long_open).alias("r"), "employee_id").select(
        F.col("r.run").alias(RUN), "employee_id")


REPORT_COLUMNS = ["employee_id", "office_id", "dt_smena_start", "parent2_dept_id", "prodtype_id",
                  "diff_h", "avg_smena_duration", "ProdTypePart_id", "qty_opers", "dt_last_load"]


def long_shift_report(turnstile: DataFrame, operations: DataFrame, rollup: DataFrame,
                      dim_prodtype: DataFrame, as_of=DEFAULT_AS_OF,
                      rules: ShiftRules = DEFAULT_SHIFT_RULES,
                      latest: dict | None = None) -> DataFrame:
    """One row per open long shift and operation type of its employee, per run.

    Employees without a closed shift are dropped; an employee without recent
    operations gets one row of zeros. ``dt_last_load`` is the run time. Passes and operations
    are copied to a run only for employees who may have an open long shift then.
    """
    runs = as_runs(as_of)
    latest = latest if latest is not None else latest_pass_times(turnstile, runs)
    days = rules.lookback_days
    passes = turnstile.select("employee_id", "office_id", "dt", "is_in").where(
        F.col("dt").between(minus_days(ts_literal(runs[0]), days), ts_literal(runs[-1])))
    events = rows_of_runs(passes, long_open_entries(turnstile, latest, rules), days)
    # The intervals feed the flagged shifts, the employee filter and the
    # averages; a reliable checkpoint computes them once per batch of runs.
    ensure_checkpoint_dir(turnstile.sparkSession)
    intervals = intervals_from_events(events, rules).checkpoint()
    flagged = open_long_shifts(open_shifts(intervals, latest), rollup, rules)
    who = flagged.select(RUN, "employee_id").distinct()
    recent = operations.select("employee_id", "prodtype_id", "dt").where(F.col("dt").between(
        minus_days(ts_literal(runs[0]), rules.operations_days), ts_literal(runs[-1])))
    ops = count_operations(rows_of_runs(recent, who, rules.operations_days), dim_prodtype)
    avg = avg_shift_duration(intervals.join(who, [RUN, "employee_id"], "left_semi"))
    zero = F.lit(0).cast("long")
    out = (flagged.join(ops, [RUN, "employee_id"], "left")
           .join(avg, [RUN, "employee_id"], "inner"))
    return out.select(
        "employee_id", "office_id", "dt_smena_start", "parent2_dept_id",
        F.coalesce("prodtype_id", zero).alias("prodtype_id"),
        F.col("diff_h").cast("long").alias("diff_h"),
        "avg_smena_duration",
        F.coalesce("ProdTypePart_id", zero).alias("ProdTypePart_id"),
        F.coalesce("qty_opers", zero).alias("qty_opers"),
        F.col(RUN).alias("dt_last_load"))


def employee_shift_summary(intervals: DataFrame) -> DataFrame:
    """Shifts, open shifts, total and longest closed hours per run and employee."""
    closed_h = F.when(F.col("dt_smena_end").isNotNull(), shift_hours())
    return (intervals.groupBy(RUN, "employee_id")
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.count(F.when(F.col("dt_smena_end").isNull(), 1)).alias("open_shifts"),
                 F.coalesce(F.sum(closed_h), F.lit(0).cast("long")).alias("closed_hours"),
                 F.max(closed_h).alias("longest_h")))


def shift_duration_quantiles(intervals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of closed-shift hours per office."""
    hours = shift_hours()
    return (intervals.where(F.col("dt_smena_end").isNotNull())
            .groupBy(RUN, "office_id")
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.percentile_approx(hours, 0.5, accuracy).cast("long").alias("p50_h"),
                 F.percentile_approx(hours, 0.9, accuracy).cast("long").alias("p90_h")))


def _day_buckets(intervals: DataFrame, end_col: str) -> DataFrame:
    """One row per shift and calendar day it touches (for bucketed range joins)."""
    return intervals.withColumn(
        "day", F.explode(F.sequence(F.to_date("dt_smena_start"), F.to_date(F.col(end_col)))))


def operations_in_open_shift(open_: DataFrame, operations: DataFrame, as_of=DEFAULT_AS_OF,
                             rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Operations, distinct items and the latest operation so far in every open shift."""
    keys = [RUN, "employee_id", "dt_smena_start"]
    ops = tag_runs(operations.select("employee_id", "item_id", "dt"), as_runs(as_of),
                   rules.lookback_days)
    stats = (ops.join(open_.select(*keys).distinct(), [RUN, "employee_id"])
             .where(F.col("dt") >= F.col("dt_smena_start"))
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("qty_opers"),
                  F.count_distinct(F.when(F.col("item_id") > 0, F.col("item_id"))).alias("items"),
                  F.max("dt").alias("last_dt")))
    zero = F.lit(0).cast("long")
    return open_.join(stats, keys, "left").select(
        RUN, "employee_id", "office_id", "dt_smena_start",
        F.coalesce("qty_opers", zero).alias("qty_opers"), F.coalesce("items", zero).alias("items"),
        "last_dt")


def operations_per_shift(intervals: DataFrame, operations: DataFrame, as_of=DEFAULT_AS_OF,
                         rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Operations and distinct items inside each closed shift ``[start, end)``.

    Only operations inside the runs' look-back windows, by employees with shifts, are
    read and shuffled.

    Shifts are joined to operations on (employee, day) after spreading each
    shift over the days it touches, so the join never pairs all operations of
    an employee with all its shifts. Repeated shifts are counted once and
    repeated in the output.
    """
    keys = [RUN, "employee_id", "office_id", "dt_smena_start", "dt_smena_end"]
    closed = (intervals.where(F.col("dt_smena_end").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")))
    spread = _day_buckets(closed.drop("copies"), "dt_smena_end")
    runs = as_runs(as_of)
    window = F.col("dt").between(minus_days(ts_literal(runs[0]), rules.lookback_days),
                                 ts_literal(runs[-1]))
    ops = (operations.where(F.col("employee_id").isNotNull() & window)
           .join(closed.select("employee_id").distinct(), "employee_id", "left_semi")
           .select("employee_id", "item_id", "dt", F.to_date("dt").alias("day")))
    hits = (spread.join(ops, ["employee_id", "day"])
            .where((F.col("dt") >= F.col("dt_smena_start")) & (F.col("dt") < F.col("dt_smena_end"))))
    stats = (hits.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("qty_opers"),
                  F.count_distinct(F.when(F.col("item_id") > 0, F.col("item_id"))).alias("items")))
    zero = F.lit(0).cast("long")
    stats = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "qty_opers", "items")
    same = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    out = closed.join(stats, same, "left").select(
        *keys, "copies",
        F.coalesce("qty_opers", zero).alias("qty_opers"),
        F.coalesce("items", zero).alias("items"))
    return (out.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
            .drop("_copy", "copies"))


def operations_outside_shifts(intervals: DataFrame, operations: DataFrame, as_of=DEFAULT_AS_OF,
                              rules: ShiftRules = DEFAULT_SHIFT_RULES) -> DataFrame:
    """Operations in each run's window, of employees with shifts, that fall in none of them.

    Closed shifts cover ``[start, end)``, open ones ``[start, as_of]``. The
    test is an anti join on (run, employee, day) with the time condition, so
    repeated operation rows stay repeated.
    """
    cover = (intervals.select(RUN, "employee_id", "dt_smena_start", "dt_smena_end").distinct()
             .withColumn("_until", F.coalesce("dt_smena_end", F.col(RUN))))
    spread = _day_buckets(cover, "_until").select(
        F.col(RUN).alias("_r"), F.col("employee_id").alias("_e"), F.col("day").alias("_d"),
        "dt_smena_start", "dt_smena_end")
    ops = (tag_runs(operations.select("item_id", "employee_id", "prodtype_id", "dt"),
                    as_runs(as_of), rules.lookback_days)
           .join(intervals.select(RUN, "employee_id").distinct(), [RUN, "employee_id"], "left_semi")
           .withColumn("_day", F.to_date("dt")))
    inside = ((F.col(RUN) == F.col("_r")) & (F.col("employee_id") == F.col("_e"))
              & (F.col("_day") == F.col("_d"))
              & (F.col("dt") >= F.col("dt_smena_start"))
              & F.when(F.col("dt_smena_end").isNull(), F.col("dt") <= F.col(RUN))
                 .otherwise(F.col("dt") < F.col("dt_smena_end")))
    return ops.join(spread, inside, "left_anti").select(RUN, "item_id", "employee_id",
                                                        "prodtype_id", "dt")
