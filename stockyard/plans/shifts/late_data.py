"""Long-shift alerts that were wrong because turnstile passes reached the store late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import minus_days, ts_literal
from stockyard.operators.skew import spread_join
from stockyard.plans.shifts import shifts as sh
from stockyard.session import materialize

RUN = sh.RUN
ALERT = [RUN, "employee_id", "dt_smena_start"]


def _alerts(events: DataFrame, latest: dict, rules: sh.ShiftRules) -> DataFrame:
    """Distinct alerts of each run: open long shifts of employees who also have a closed one."""
    intervals = materialize(
        sh.intervals_from(sh.starts_from_events(events, rules), events, rules), "intervals")
    closed = intervals.where("dt_smena_end IS NOT NULL").select(RUN, "employee_id").distinct()
    return (sh.open_shifts(intervals, latest)
            .where(F.col("age_h").between(rules.min_open_h, rules.max_open_h))
            .select(*ALERT).distinct().join(closed, [RUN, "employee_id"], "left_semi"))


def late_data_audit(turnstile: DataFrame, as_of,
                    rules: sh.ShiftRules = sh.DEFAULT_SHIFT_RULES) -> DataFrame:
    """``as_of, employee_id, dt_smena_start, error`` for every wrong alert of the given runs.

    Each run is computed as reported, from the passes that had been loaded by then, and as
    known now. An alert that only the report has is a ``false_alarm``, one that only the
    present knowledge has was ``missed``. The two can differ only for employees with a pass
    in the run's window that was still on its way, or for everyone where the latest pass of
    anyone, to which ages count, was. Only these employees' passes are copied to the run.
    """
    runs = sh.as_runs(as_of)
    passes = turnstile.select("employee_id", "office_id", "dt", "is_in", "load_dt").where(
        F.col("dt").between(minus_days(ts_literal(runs[0]), rules.lookback_days), ts_literal(runs[-1])))
    known = sh.latest_pass_times(turnstile, runs)
    reported = sh.latest_pass_times(turnstile, runs, loaded=True)
    moved = [a for a in runs if known[a] != reported[a]
             and (reported[a] is None or known[a].replace(minute=0, second=0)
                  != reported[a].replace(minute=0, second=0))]
    every = F.array(*map(ts_literal, runs))
    inside = lambda a: (F.col("dt") <= a) & (minus_days(a, rules.lookback_days) <= F.col("dt"))
    missed = F.filter(every, lambda a: inside(a) & (F.col("load_dt") > a)
                      & ~a.isin([ts_literal(m) for m in moved]))
    late = (passes.where("load_dt > dt").select("employee_id", F.explode(missed).alias(RUN))
            .groupBy("employee_id").agg(F.collect_set(RUN).alias("runs")))
    events = (spread_join(passes, late, "employee_id", ["dt"])
              .withColumn(RUN, F.explode(F.filter("runs", inside))).drop("runs"))
    if moved:
        events = events.unionByName(sh.tag_runs(passes, moved, rules.lookback_days))
    events = materialize(events, "passes")
    as_reported = _alerts(events.where(F.col("load_dt") <= F.col(RUN)), reported, rules)
    return (as_reported.withColumn("error", F.lit("false_alarm"))
            .unionByName(_alerts(events, known, rules).withColumn("error", F.lit("missed")))
            .groupBy(*ALERT).agg(F.count("*").alias("n"), F.min("error").alias("error"))
            .where("n = 1").drop("n"))
