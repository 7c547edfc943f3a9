"""Order-stage queries against their DuckDB statements, on two table folders."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from stockyard.plans.orders import jobs, merge
from stockyard.plans.orders import stages as st
from stockyard.plans.orders import statements as ref
from stockyard.sources.tables import read_table

CASES = [
    (jobs.order_position_snapshot_job, ref.ORDER_POSITION_SNAPSHOT_SQL),
    (jobs.active_marketplace_positions_job, ref.ACTIVE_MARKETPLACE_POSITIONS_SQL),
    (jobs.item_last_place_job, ref.ITEM_LAST_PLACE_SQL),
    (jobs.positions_with_place_job, ref.POSITIONS_WITH_PLACE_SQL),
    (jobs.item_latest_state_job, ref.ITEM_LATEST_STATE_SQL),
    (jobs.item_stage_evidence_job, ref.ITEM_STAGE_EVIDENCE_SQL),
    (jobs.order_stage_report_compute, ref.ORDER_STAGE_REPORT_SQL),
    (jobs.stage_counts_job, ref.STAGE_COUNTS_SQL),
    (jobs.unstaged_positions_job, ref.UNSTAGED_POSITIONS_SQL),
    (jobs.delivery_backlog_job, ref.DELIVERY_BACKLOG_SQL),
    (jobs.idle_positions_job, ref.IDLE_POSITIONS_SQL),
    (jobs.shared_item_positions_job, ref.SHARED_ITEM_POSITIONS_SQL),
    (jobs.operation_position_asof_job, ref.OPERATION_POSITION_ASOF_SQL),
    (jobs.order_stage_report_as_of_job, ref.ORDER_STAGE_REPORT_AS_OF_SQL),
    (jobs.order_stage_changes_job, ref.ORDER_STAGE_CHANGES_SQL),
    (jobs.stage_transition_matrix_job, ref.STAGE_TRANSITION_MATRIX_SQL),
    (jobs.order_stage_history_job, ref.ORDER_STAGE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_statements(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_merged_increments_equal_the_snapshot(spark, request, folder):
    root = request.getfixturevalue(folder)
    log = read_table(spark, root, "order_log")
    table = tempfile.mkdtemp(prefix="state-")
    # Parts that share positions, in no order of time, one of them merged twice.
    for part in (2, 0, 1, 0):
        merge.merge_increment(spark, table, log.where(F.col("log_id") % 3 == part))
    assert_same_rows(merge.current_state(spark, table), duck(root), ref.ORDER_POSITION_SNAPSHOT_SQL)


def test_small_increments_do_not_rewrite_the_whole_state(spark, small):
    log = read_table(spark, small, "order_log").where("is_marketplace = 1")
    table = tempfile.mkdtemp(prefix="state-")
    whole = spark.read.parquet(merge.merge_increment(spark, table, log)).count()
    # Made-up changes: one position after the other gets a later status.
    ids = sorted(r[0] for r in log.select("position_id").distinct().collect())[:2]
    for i, position in enumerate(ids, 1):
        change = log.where(F.col("position_id") == position).withColumns(
            {"log_id": F.lit(1 << 60), "status_id": F.lit(77).cast("long")})
        written = spark.read.parquet(merge.merge_increment(spark, table, change)).count()
        assert written == i < whole
    state = merge.current_state(spark, table)
    assert state.count() == whole
    assert sorted(r.position_id for r in state.where("status_id = 77").collect()) == ids


def test_histories_are_grouped_before_they_are_joined(spark, small, capsys):
    # A join of whole histories would sort every row of them in its tasks.
    jobs.idle_positions_job(spark, small).explain()
    jobs.item_stage_evidence_job(spark, small).explain()
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "LeftSemi" not in plans


def test_order_log_is_read_once(spark, small):
    plan = st.plan_order_stages(st.read_order_inputs(spark, small))
    assert "order_log" not in " ".join(plan.evidence.inputFiles() + plan.report.inputFiles())
