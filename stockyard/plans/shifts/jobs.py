"""Shift and long-shift jobs: read the tables under ``root`` and return one result each.

``long_shift_report_job`` appends its run to a snapshot table (a retried run
appends once) and returns the rows stored for that run;
``long_shift_backfill_job`` fills a period hour by hour in batches, resuming
after a stop at the first hour not yet written.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.time import parse_ts
from stockyard.plans.shifts import shifts as sh
from stockyard.plans.shifts.late_data import late_data_audit
from stockyard.session import table_root
from stockyard.sinks.snapshots import RUN_KEY, append_runs, read_snapshots, written_runs
from stockyard.sources.dictionaries import load_dictionary, load_validated_dictionaries
from stockyard.sources.schemas import LONG_SHIFT_REPORT
from stockyard.sources.tables import read_table

DEFAULT_AS_OF = sh.DEFAULT_AS_OF
BACKFILL_START = "2026-11-18 00:18:00"
BACKFILL_END = "2026-11-25 23:18:00"
RUN = sh.RUN


def run_key(as_of) -> str:
    return parse_ts(as_of).strftime("%Y%m%dT%H%M%S")


def _source_tag(root: str) -> str:
    """Snapshot tables are kept per source folder, so runs of different sources never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def _turnstile(spark, root):
    return read_table(spark, root, "turnstile")


def shift_starts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sh.shift_starts(_turnstile(spark, root), as_of).drop(RUN)


def shift_intervals_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sh.shift_intervals(_turnstile(spark, root), as_of).drop(RUN)


def open_shifts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _turnstile(spark, root)
    return sh.open_shifts(sh.shift_intervals(t, as_of), sh.latest_pass_times(t, as_of)).drop(RUN)


def employee_department_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.employee_department_rollup(load_dictionary(spark, root, "dim_employee"),
                                         load_dictionary(spark, root, "dim_department"))


def open_long_shifts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _turnstile(spark, root)
    open_ = sh.open_shifts(sh.shift_intervals(t, as_of), sh.latest_pass_times(t, as_of))
    return sh.open_long_shifts(open_, employee_department_rollup_job(spark, root)).drop(RUN)


def recent_operation_counts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    prodtype = load_dictionary(spark, root, "dim_prodtype")
    return sh.recent_operation_counts(read_table(spark, root, "operations"), prodtype,
                                      as_of).drop(RUN)


def avg_shift_duration_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sh.avg_shift_duration(sh.shift_intervals(_turnstile(spark, root), as_of)).drop(RUN)


def employee_shift_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sh.employee_shift_summary(sh.shift_intervals(_turnstile(spark, root), as_of)).drop(RUN)


def approx_shift_duration_quantiles_job(spark: SparkSession, root: str,
                                        as_of=DEFAULT_AS_OF) -> DataFrame:
    return sh.shift_duration_quantiles(sh.shift_intervals(_turnstile(spark, root), as_of)).drop(RUN)


def shift_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every shift ever, with its exact length: what the shift models learn from."""
    return sh.shift_history(_turnstile(spark, root))


def operations_in_open_shift_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    turnstile = _turnstile(spark, root)
    open_ = sh.open_shifts(sh.shift_intervals(turnstile, as_of),
                           sh.latest_pass_times(turnstile, as_of))
    return sh.operations_in_open_shift(open_, read_table(spark, root, "operations"), as_of).drop(RUN)


def operations_per_shift_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    intervals = sh.shift_intervals(_turnstile(spark, root), as_of)
    return sh.operations_per_shift(intervals, read_table(spark, root, "operations"),
                                   as_of).drop(RUN)


def operations_outside_shifts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    intervals = sh.shift_intervals(_turnstile(spark, root), as_of)
    return sh.operations_outside_shifts(intervals, read_table(spark, root, "operations"),
                                        as_of).drop(RUN)


def _report_inputs(spark: SparkSession, root: str):
    dims = load_validated_dictionaries(spark, root, ("dim_employee", "dim_department",
                                                     "dim_prodtype"))
    rollup = sh.employee_department_rollup(dims["dim_employee"], dims["dim_department"])
    return _turnstile(spark, root), read_table(spark, root, "operations"), rollup, dims["dim_prodtype"]


def long_shift_report_compute(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report rows of one or more runs as a lazy DataFrame (no append)."""
    turnstile, operations, rollup, prodtype = _report_inputs(spark, root)
    return sh.long_shift_report(turnstile, operations, rollup, prodtype, as_of)


def _append(report: DataFrame, target: str, runs: list[_dt.datetime]) -> list[str]:
    keyed = report.withColumn(RUN_KEY, F.date_format("dt_last_load", "yyyyMMdd'T'HHmmss"))
    return append_runs(keyed, target, [run_key(a) for a in runs])


def long_shift_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          out_root: str | None = None) -> DataFrame:
    """Append the run for ``as_of`` (once) and return the rows stored for it."""
    target = out_root or table_root(spark, f"long_shift_report/{_source_tag(root)}")
    runs = sh.as_runs(as_of)
    if run_key(runs[0]) not in written_runs(spark, target):
        _append(long_shift_report_compute(spark, root, runs), target, runs)
    stored = read_snapshots(spark, target, LONG_SHIFT_REPORT)
    return stored.where(F.col("dt_last_load") == F.lit(runs[0]).cast("timestamp_ntz"))


def hourly_runs(start, end) -> list[_dt.datetime]:
    start, end = parse_ts(start), parse_ts(end)
    runs, t = [], start
    while t <= end:
        runs.append(t)
        t += _dt.timedelta(hours=1)
    return runs


def long_shift_backfill(spark: SparkSession, root: str, start=BACKFILL_START, end=BACKFILL_END,
                        out_root: str | None = None, batch_runs: int = 24) -> str:
    """Append every hourly run of ``[start, end]`` not yet written; returns the table folder.

    Runs are computed ``batch_runs`` at a time in one job each; every batch
    commits its rows and then its manifest, so a stop loses at most the
    batch in flight and a restart continues with the first unwritten hour.
    """
    target = out_root or table_root(
        spark, f"long_shift_backfill/{_source_tag(root)}/{run_key(start)}-{run_key(end)}")
    done = written_runs(spark, target)
    todo = [a for a in hourly_runs(start, end) if run_key(a) not in done]
    if not todo:
        return target
    turnstile, operations, rollup, prodtype = _report_inputs(spark, root)
    for i in range(0, len(todo), batch_runs):
        batch = todo[i:i + batch_runs]
        report = sh.long_shift_report(turnstile, operations, rollup, prodtype, batch)
        _append(report, target, batch)
    return target


def long_shift_backfill_job(spark: SparkSession, root: str, start=BACKFILL_START,
                            end=BACKFILL_END) -> DataFrame:
    """Run (or resume) the backfill and return every stored row of the period."""
    target = long_shift_backfill(spark, root, start, end)
    return read_snapshots(spark, target, LONG_SHIFT_REPORT)


def long_shift_late_data_audit_job(spark: SparkSession, root: str, start=BACKFILL_START,
                                   end=BACKFILL_END) -> DataFrame:
    """Alerts that the hourly runs from ``start`` to ``end`` raised wrongly or missed."""
    return late_data_audit(_turnstile(spark, root), hourly_runs(start, end))
