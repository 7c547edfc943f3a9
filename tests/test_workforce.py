"""Workforce queries against their DuckDB statements, on two table folders."""

import pytest

from conftest import assert_same_rows, duck
from stockyard.plans.workforce import jobs
from stockyard.plans.workforce import statements as ref

CASES = [
    (jobs.turnstile_previous_event_job, ref.TURNSTILE_PREVIOUS_EVENT_SQL),
    (jobs.turnstile_next_event_job, ref.TURNSTILE_NEXT_EVENT_SQL),
    (jobs.unpaired_entries_job, ref.UNPAIRED_ENTRIES_SQL),
    (jobs.employee_last_event_job, ref.EMPLOYEE_LAST_EVENT_SQL),
    (jobs.employee_daily_presence_job, ref.EMPLOYEE_DAILY_PRESENCE_SQL),
    (jobs.office_hourly_traffic_job, ref.OFFICE_HOURLY_TRAFFIC_SQL),
    (jobs.duplicate_swipes_job, ref.DUPLICATE_SWIPES_SQL),
    (jobs.employee_last_operation_job, ref.EMPLOYEE_LAST_OPERATION_SQL),
    (jobs.top_employees_by_operations_job, ref.TOP_EMPLOYEES_BY_OPERATIONS_SQL),
    (jobs.operation_type_mix_job, ref.OPERATION_TYPE_MIX_SQL),
    (jobs.items_handled_per_employee_day_job, ref.ITEMS_HANDLED_PER_EMPLOYEE_DAY_SQL),
    (jobs.late_arrivals_job, ref.LATE_ARRIVALS_SQL),
    (jobs.operation_type_sequence_job, ref.OPERATION_TYPE_SEQUENCE_SQL),
    (jobs.department_ancestry_job, ref.DEPARTMENT_ANCESTRY_SQL),
    (jobs.department_headcount_rollup_job, ref.DEPARTMENT_HEADCOUNT_ROLLUP_SQL),
    (jobs.employee_timesheet_job, ref.EMPLOYEE_TIMESHEET_SQL),
    (jobs.office_occupancy_hourly_job, ref.OFFICE_OCCUPANCY_HOURLY_SQL),
    (jobs.department_productivity_job, ref.DEPARTMENT_PRODUCTIVITY_SQL),
    (jobs.operations_month_to_date_job, ref.OPERATIONS_MONTH_TO_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_statements(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)
