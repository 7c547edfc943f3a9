"""The order-stage report kept current from new log rows, with a log of its changes.

Latest values are maxima, so the state of every position and item after a run, merged with the
rows that came since, is its state after the next. Stages depend on one item's positions and
records only. An update therefore decides just the items that new rows touch, takes all other
rows from the last report, and may catch up with several runs at once.

An update writes its parts under one version name, the report last. Readers follow committed
reports, so a failed update leaves the last report, its state and the change log as they were,
and one that is tried again counts once. Updates of one report must follow each other.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.time import ts_literal
from stockyard.plans.orders.runs import (EVIDENCE, decide_stages, items_seen, live_at_runs,
                                         positions_seen, report_changes)
from stockyard.plans.orders.stages import (DEFAULT_RULES, REPORT_COLUMNS, OrderInputs, StageRules,
                                           snapshot_parts)
from stockyard.session import materialize
from stockyard.sinks.files import committed, list_dirs
from stockyard.sinks.refresh import VERSION_PREFIX, publish_full_refresh

STAMP = "%Y%m%dT%H%M%S"


class IncrementalStageReport:
    """The report, its change log and the state behind them in the folder ``home``."""

    def __init__(self, spark: SparkSession, home: str, rules: StageRules = DEFAULT_RULES):
        self.spark, self.home, self.rules = spark, home.rstrip("/"), rules

    def _versions(self) -> list[str]:
        """Names of all committed updates, oldest first; each begins with its last run's time."""
        return [n.removeprefix(VERSION_PREFIX) for n in list_dirs(self.spark, f"{self.home}/report")
                if committed(self.spark, f"{self.home}/report/{n}")]

    def _read(self, part: str, *versions: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.home}/{part}/{VERSION_PREFIX}{v}" for v in versions])

    def report(self) -> DataFrame:
        """The report after the latest run."""
        return self._read("report", self._versions()[-1])

    def changes(self) -> DataFrame:
        """Rows inserted, updated and deleted by each run; in order they rebuild the report."""
        return self._read("changes", *self._versions())

    def update(self, inputs: OrderInputs, runs: Sequence[dt.datetime]) -> None:
        """Bring the report up to the last of ``runs`` (ascending). Runs already done are skipped."""
        last = (self._versions() or [None])[-1]
        if last is not None:
            done = dt.datetime.strptime(last.split("-")[0], STAMP)
            runs = [done, *[r for r in runs if r > done]]
            if len(runs) == 1:
                return
            new = F.col("dt") > ts_literal(done)
            inputs = OrderInputs(*[log.where(new) for log in (
                inputs.order_log, inputs.item_places, inputs.item_states, inputs.operations)],
                inputs.dim_place, inputs.dim_place_rows)
        moved = materialize(positions_seen(inputs, runs, self.rules), "moved-positions")
        seen = materialize(items_seen(inputs, runs, self.rules), "seen-items")
        positions, items = moved, seen
        if last is not None:
            # The state before these runs stands at number 0, the time of the last one done.
            positions = moved.unionByName(self._read("positions", last).withColumn("run", F.lit(0)))
            items = seen.unionByName(self._read("items", last).withColumn("run", F.lit(0)))
        live = live_at_runs(positions, len(runs), self.rules)
        touched = (live.join(moved.select("position_id").distinct(), "position_id", "left_semi")
                   .select("item_id").union(seen.select("item_id")).distinct())
        if last is not None:
            live = live.join(touched, "item_id", "left_semi")
        stages = materialize(decide_stages(
            live, items.join(live.select("item_id").distinct(), "item_id", "left_semi"), inputs,
            len(runs), self.rules), "decided-stages")
        changes, report = report_changes(stages, runs), stages.where(F.col("until") == len(runs))
        report = report.select(*REPORT_COLUMNS)
        if last is not None:
            changes = changes.where(F.col("run") > ts_literal(runs[0]))
            report = report.unionByName(self._read("report", last).join(touched, "item_id", "left_anti"))
        version = f"{runs[-1].strftime(STAMP)}-{uuid.uuid4().hex[:8]}"
        state = {"positions": (positions, "position_id", list(snapshot_parts(self.rules))),
                 "items": (items, "item_id", EVIDENCE)}
        for part, (rows, key, values) in state.items():
            publish_full_refresh(rows.groupBy(key).agg(*[F.max(v).alias(v) for v in values]),
                                 f"{self.home}/{part}", version=version)
        publish_full_refresh(changes, f"{self.home}/changes", version=version)
        publish_full_refresh(report, f"{self.home}/report", sort_by=["position_id"], version=version)
