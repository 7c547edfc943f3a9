"""Workforce jobs: read the tables under ``root`` and return one result each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans.workforce import departments as dp
from stockyard.plans.workforce import estimates as est
from stockyard.plans.workforce import passes as ps
from stockyard.plans.workforce import paths, productivity
from stockyard.plans.workforce import stays
from stockyard.plans.workforce import work as wk
from stockyard.sources.dictionaries import load_dictionary
from stockyard.sources.tables import read_table

DEFAULT_AS_OF = wk.DEFAULT_AS_OF


def _turnstile(spark, root):
    return read_table(spark, root, "turnstile")


def _operations(spark, root):
    return read_table(spark, root, "operations")


def _prodtype(spark, root):
    return load_dictionary(spark, root, "dim_prodtype")


def turnstile_previous_event_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.previous_pass(_turnstile(spark, root))


def turnstile_next_event_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.next_pass(_turnstile(spark, root))


def unpaired_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.unpaired_entries(_turnstile(spark, root))


def employee_last_event_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.employee_last_event(_turnstile(spark, root))


def employee_daily_presence_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.employee_daily_presence(_turnstile(spark, root))


def office_hourly_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.office_hourly_traffic(_turnstile(spark, root))


def duplicate_swipes_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.duplicate_swipes(_turnstile(spark, root))


def employee_last_operation_job(spark: SparkSession, root: str) -> DataFrame:
    return wk.employee_last_operation(_operations(spark, root))


def top_employees_by_operations_job(spark: SparkSession, root: str,
                                    as_of=DEFAULT_AS_OF) -> DataFrame:
    return wk.top_employees_by_operations(_operations(spark, root), _prodtype(spark, root), as_of)


def operation_type_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return wk.operation_type_mix(_operations(spark, root), _prodtype(spark, root))


def items_handled_per_employee_day_job(spark: SparkSession, root: str) -> DataFrame:
    return wk.items_handled_per_employee_day(_operations(spark, root))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return wk.late_arrivals({"operations": _operations(spark, root),
                             "turnstile": _turnstile(spark, root)})


def operation_type_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    return wk.operation_type_sequence(_operations(spark, root))


def department_ancestry_job(spark: SparkSession, root: str) -> DataFrame:
    return dp.department_ancestry(load_dictionary(spark, root, "dim_department"))


def department_headcount_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return dp.department_headcount_rollup(load_dictionary(spark, root, "dim_employee"),
                                          load_dictionary(spark, root, "dim_department"))


def approx_daily_active_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return est.approx_daily_active_employees(_turnstile(spark, root))


def approx_distinct_items_operated_job(spark: SparkSession, root: str) -> DataFrame:
    return est.approx_distinct_items_operated(_operations(spark, root))


def approx_operation_heavy_hitters_job(spark: SparkSession, root: str) -> DataFrame:
    return est.operation_heavy_hitters(_operations(spark, root))


def employee_timesheet_job(spark: SparkSession, root: str) -> DataFrame:
    return stays.timesheet(_turnstile(spark, root))


def office_occupancy_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return stays.occupancy(_turnstile(spark, root))


def operations_month_to_date_job(spark: SparkSession, root: str,
                                 as_of="2026-10-31 14:18:00") -> DataFrame:
    return wk.operations_month_to_date(_operations(spark, root), _prodtype(spark, root), as_of)


def department_productivity_job(spark: SparkSession, root: str) -> DataFrame:
    return productivity.department_productivity(_turnstile(spark, root), _operations(spark, root),
                                                load_dictionary(spark, root, "dim_employee"))


def frequent_operation_paths_job(spark: SparkSession, root: str, percent: float = 1) -> DataFrame:
    return paths.frequent_operation_paths(_operations(spark, root), percent)


def office_workload_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return stays.workload(_turnstile(spark, root), _operations(spark, root))
