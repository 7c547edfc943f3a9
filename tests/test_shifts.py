"""Shift queries against their DuckDB statements, and the snapshot sinks' run ledger."""

import pytest

from conftest import assert_same_rows, duck
from stockyard.plans.shifts import jobs
from stockyard.plans.shifts import statements as ref

CASES = [
    (jobs.shift_starts_job, ref.SHIFT_STARTS_SQL),
    (jobs.shift_intervals_job, ref.SHIFT_INTERVALS_SQL),
    (jobs.open_shifts_job, ref.OPEN_SHIFTS_SQL),
    (jobs.open_long_shifts_job, ref.OPEN_LONG_SHIFTS_SQL),
    (jobs.employee_department_rollup_job, ref.EMPLOYEE_DEPARTMENT_ROLLUP_SQL),
    (jobs.recent_operation_counts_job, ref.RECENT_OPERATION_COUNTS_SQL),
    (jobs.avg_shift_duration_job, ref.AVG_SHIFT_DURATION_SQL),
    (jobs.employee_shift_summary_job, ref.EMPLOYEE_SHIFT_SUMMARY_SQL),
    (jobs.operations_per_shift_job, ref.OPERATIONS_PER_SHIFT_SQL),
    (jobs.operations_outside_shifts_job, ref.OPERATIONS_OUTSIDE_SHIFTS_SQL),
    (jobs.shift_history_job, ref.SHIFT_HISTORY_SQL),
    (jobs.operations_in_open_shift_job, ref.OPERATIONS_IN_OPEN_SHIFT_SQL),
    (jobs.long_shift_report_compute, ref.LONG_SHIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_statements(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def _report_union_sql(runs):
    return " UNION ALL ".join(f"SELECT * FROM ({ref.long_shift_report_sql(r)})" for r in runs)


def test_report_run_appends_once(spark, small):
    import tempfile
    out = tempfile.mkdtemp(prefix="long-shift-")
    first = jobs.long_shift_report_job(spark, small, out_root=out).count()
    again = jobs.long_shift_report_job(spark, small, out_root=out).count()
    assert first == again
    from stockyard.sinks.snapshots import read_snapshots
    from stockyard.sources.schemas import LONG_SHIFT_REPORT
    assert read_snapshots(spark, out, LONG_SHIFT_REPORT).count() == first


def test_backfill_resumes_and_never_repeats(spark, odd):
    import tempfile
    from stockyard.sinks.snapshots import read_snapshots, written_runs
    from stockyard.sources.schemas import LONG_SHIFT_REPORT
    out = tempfile.mkdtemp(prefix="backfill-")
    start, end = "2026-11-20 06:18:00", "2026-11-20 11:18:00"
    # A first run that stopped after the first three hours ...
    jobs.long_shift_backfill(spark, odd, start, "2026-11-20 08:18:00", out_root=out, batch_runs=2)
    assert len(written_runs(spark, out)) == 3
    # ... then the full period, twice.
    jobs.long_shift_backfill(spark, odd, start, end, out_root=out, batch_runs=2)
    jobs.long_shift_backfill(spark, odd, start, end, out_root=out, batch_runs=2)
    runs = [r.strftime("%Y-%m-%d %H:%M:%S") for r in jobs.hourly_runs(start, end)]
    assert len(written_runs(spark, out)) == len(runs)
    assert_same_rows(read_snapshots(spark, out, LONG_SHIFT_REPORT), duck(odd),
                     _report_union_sql(runs))


def test_report_copies_passes_only_where_a_shift_may_be_long(spark, odd, monkeypatch):
    from stockyard.plans.shifts import shifts
    copied = []
    write = shifts.materialize

    def counted(df, purpose):
        out = write(df, purpose)
        copied.append(out.count())
        return out

    monkeypatch.setattr(shifts, "materialize", counted)
    runs = jobs.hourly_runs("2026-11-20 00:18:00", "2026-11-20 23:18:00")
    report = jobs.long_shift_report_compute(spark, odd, runs)
    texts = [r.strftime("%Y-%m-%d %H:%M:%S") for r in runs]
    assert_same_rows(report, duck(odd), _report_union_sql(texts))
    # Every run's whole window would be about 24 times the passes of two weeks.
    passes = duck(odd).execute("SELECT count(*) FROM turnstile WHERE dt BETWEEN "
                               "'2026-11-06 00:18:00' AND '2026-11-20 23:18:00'").fetchone()[0]
    assert 0 < sum(copied) < 6 * passes
