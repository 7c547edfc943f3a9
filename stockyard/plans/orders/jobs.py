"""Order-stage jobs: read the tables under ``root`` and return one result each.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
input tables, plus keyword parameters with the defaults of the hourly and
twice-daily runs. ``order_stage_report_job`` also publishes the report as a
new committed version (full refresh) and returns the published table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.time import parse_ts
from stockyard.plans.orders import activity
from stockyard.plans.orders import history as hist
from stockyard.plans.orders import runs
from stockyard.plans.orders import stages as st
from stockyard.plans.orders.incremental import IncrementalStageReport
from stockyard.plans.orders.timeline import item_timeline
from stockyard.session import table_root
from stockyard.sinks.refresh import publish_full_refresh, read_current
from stockyard.sources.schemas import ORDER_STAGE_REPORT
from stockyard.sources.tables import read_table

AS_OF_AUDIT = "2026-11-15 00:00:00"
CHANGES_FROM = "2026-11-20 00:00:00"
CHANGES_TO = "2026-11-27 00:00:00"
HISTORY_FROM = "2026-11-18 00:12:00"
HISTORY_TO = "2026-11-25 12:12:00"


def order_position_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return st.order_position_snapshot(read_table(spark, root, "order_log"))


def active_marketplace_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return st.active_positions(st.order_position_snapshot(read_table(spark, root, "order_log")))


def item_last_place_job(spark: SparkSession, root: str) -> DataFrame:
    return st.item_last_place(read_table(spark, root, "item_places"))


def positions_with_place_job(spark: SparkSession, root: str) -> DataFrame:
    active = active_marketplace_positions_job(spark, root)
    return st.positions_with_place(active, st.item_last_place(read_table(spark, root, "item_places")))


def item_latest_state_job(spark: SparkSession, root: str) -> DataFrame:
    return st.item_latest_state(read_table(spark, root, "item_states"))


def item_stage_evidence_job(spark: SparkSession, root: str) -> DataFrame:
    return st.plan_order_stages(st.read_order_inputs(spark, root)).evidence


def order_stage_report_compute(spark: SparkSession, root: str) -> DataFrame:
    """The report as a lazy DataFrame (no publication)."""
    return st.order_stage_report(st.read_order_inputs(spark, root))


def order_stage_report_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Compute the report, publish it as a full refresh, return the published table."""
    report = order_stage_report_compute(spark, root)
    target = out_root or table_root(spark, "order_stage_report")
    publish_full_refresh(report, target, sort_by=["position_id"])
    return read_current(spark, target, ORDER_STAGE_REPORT)


def stage_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return st.stage_counts(order_stage_report_compute(spark, root))


def unstaged_positions_job(spark: SparkSession, root: str) -> DataFrame:
    plan = st.plan_order_stages(st.read_order_inputs(spark, root))
    return st.unstaged_positions(plan.pwp, plan.report)


def shared_item_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return st.shared_item_positions(active_marketplace_positions_job(spark, root))


def operation_position_asof_job(spark: SparkSession, root: str,
                                types: tuple[int, ...] = (16021, 30001)) -> DataFrame:
    return st.operation_position_asof(active_marketplace_positions_job(spark, root),
                                      read_table(spark, root, "operations"), types)


def order_stage_report_as_of_job(spark: SparkSession, root: str, as_of=AS_OF_AUDIT) -> DataFrame:
    """The report computed from the histories as they stood at ``as_of``."""
    return st.order_stage_report(st.read_order_inputs(spark, root).up_to(as_of))


def _moves(spark: SparkSession, root: str, from_as_of, to_as_of) -> DataFrame:
    times = [parse_ts(from_as_of), parse_ts(to_as_of)]
    return runs.stage_moves(runs.stages_at_runs(st.read_order_inputs(spark, root), times))


def order_stage_changes_job(spark: SparkSession, root: str, from_as_of=CHANGES_FROM,
                            to_as_of=CHANGES_TO) -> DataFrame:
    """Positions whose stage differs between two runs, or that only one of them has."""
    moves = _moves(spark, root, from_as_of, to_as_of)
    return moves.where(~F.col("stage_from").eqNullSafe(F.col("stage_to")))


def stage_transition_matrix_job(spark: SparkSession, root: str, from_as_of=CHANGES_FROM,
                                to_as_of=CHANGES_TO) -> DataFrame:
    """Positions per stage before and after; NULL stands for absent."""
    return (_moves(spark, root, from_as_of, to_as_of).groupBy("stage_from", "stage_to")
            .agg(F.count("*").alias("positions")).where("stage_from IS NOT NULL OR stage_to IS NOT NULL"))


def order_stage_history_job(spark: SparkSession, root: str, start=HISTORY_FROM,
                            end=HISTORY_TO) -> DataFrame:
    """Each position's stages over the twice-daily runs of a period, as unbroken stretches."""
    times = runs.scheduled_runs(start, end)
    return runs.stage_history(runs.stages_at_runs(st.read_order_inputs(spark, root), times), times)


def order_stage_report_incremental_job(spark: SparkSession, root: str, start=HISTORY_FROM,
                                       end=HISTORY_TO, out_root: str | None = None) -> DataFrame:
    """Update the report by the twice-daily runs from ``start`` to ``end``; returns all changes.

    A later call with a later ``end`` reads only log rows that came after the last run.
    """
    tag = hashlib.sha1(f"{root.rstrip('/')} {start}".encode()).hexdigest()[:12]
    report = IncrementalStageReport(
        spark, out_root or table_root(spark, f"order_stage_report_incremental/{tag}"))
    report.update(st.read_order_inputs(spark, root), runs.scheduled_runs(start, end))
    return report.changes()


def idle_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.idle_positions(st.read_order_inputs(spark, root))


def item_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return item_timeline(st.read_order_inputs(spark, root, validate=False))


def delivery_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return st.delivery_backlog(order_stage_report_compute(spark, root))


def sample_report_for_audit_job(spark: SparkSession, root: str, fraction: float = 0.01,
                                seed: int = 17) -> DataFrame:
    return st.sample_for_audit(order_stage_report_compute(spark, root), fraction, seed)


def order_log_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.order_log_dedup(read_table(spark, root, "order_log"))


def position_current_row_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.position_current_row(read_table(spark, root, "order_log"))


def status_dwell_times_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.status_dwell_times(read_table(spark, root, "order_log"))


def late_order_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.late_order_rows(read_table(spark, root, "order_log"))


def delivery_date_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.delivery_date_changes(read_table(spark, root, "order_log"))


def shared_item_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.shared_item_groups(read_table(spark, root, "order_log"))


def _stage_rows(spark: SparkSession, root: str, stage: int) -> DataFrame:
    """Report rows claimed by one stage rule."""
    return order_stage_report_compute(spark, root).where(f"stage = {int(stage)}")


def stage_9_item_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Positions whose item's latest state is a stage-9 code (one position per item)."""
    return _stage_rows(spark, root, 9)


def stage_8_place_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Positions whose item's current place has a stage-8 place type (one per item)."""
    return _stage_rows(spark, root, 8)


def stage_7_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _stage_rows(spark, root, 7)


def stage_3_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _stage_rows(spark, root, 3)


def stage_6_operation_job(spark: SparkSession, root: str) -> DataFrame:
    """Positions claimed by the item's latest stage-6 operation (latest start before it)."""
    return _stage_rows(spark, root, 6)


def stage_5_operation_job(spark: SparkSession, root: str) -> DataFrame:
    """Positions claimed by the item's latest stage-5 operation (latest start before it)."""
    return _stage_rows(spark, root, 5)


def stage_4_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _stage_rows(spark, root, 4)


def stage_2_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _stage_rows(spark, root, 2)


def stage_1_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _stage_rows(spark, root, 1)
