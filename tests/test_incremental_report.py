"""The incrementally kept order-stage report against reports computed anew at every run."""

import tempfile

import pytest

from conftest import duck, rows_of_spark, rows_of_sql
from stockyard.plans.orders.incremental import IncrementalStageReport
from stockyard.plans.orders.jobs import order_stage_report_incremental_job
from stockyard.plans.orders.runs import scheduled_runs
from stockyard.plans.orders.statements import report_as_of_sql

START, MIDDLE, END = "2026-11-18 00:12:00", "2026-11-20 12:12:00", "2026-11-22 12:12:00"
VALUES = ["position_id", "item_id", "mx", "stage", "dt_stage", "delivery_dt"]


def replayed(root):
    """All changes between the full reports of successive runs, and the last report."""
    con, before, changes = duck(root), {}, set()
    for run in scheduled_runs(START, END):
        now = {r[0]: r for r in rows_of_sql(con, report_as_of_sql(str(run)), VALUES)}
        changes |= {(run, "update" if p in before else "insert", *r)
                    for p, r in now.items() if r != before.get(p)}
        changes |= {(run, "delete", p, *[None] * 5) for p in before.keys() - now.keys()}
        before = now
    return changes, sorted(before.values())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_changes_and_report_equal_full_runs(spark, request, folder):
    root = request.getfixturevalue(folder)
    home = tempfile.mkdtemp(prefix="report-")
    want, last = replayed(root)
    # Several runs at once, a single one from the state they left, the rest, and nothing new.
    for end in (MIDDLE, "2026-11-21 00:12:00", END, END):
        log = order_stage_report_incremental_job(spark, root, START, end, out_root=home)
    got = rows_of_spark(log, ["run", "change", *VALUES])
    assert len(got) == len(set(got)) and set(got) == want
    report = IncrementalStageReport(spark, home)
    assert sorted(rows_of_spark(report.report(), VALUES)) == last
    # An update that stopped before its report was written leaves no trace.
    report._read("changes", report._versions()[0]).write.parquet(
        f"{home}/changes/version=20261123T001200-stopped")
    assert report.changes().count() == len(got)
