"""Fulfilment stages at many report runs, from one reading of every history.

A row of a history is first seen by one run, and latest values are maxima, so each history
is summed up by key and run once and carried forward. An item's stages are then decided only
at runs that see something new about it: a change of one of its positions, of its state or
place, or a relevant operation. Between those runs they stand. So the work follows the
changes in the logs and not the number of runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.lookup import lookup
from stockyard.functions.time import parse_ts, ts_literal
from stockyard.operators.latest import arg_max, max_if
from stockyard.plans.orders.stages import (DEFAULT_RULES, OrderInputs, StageRules, active_positions,
                                           claim_stages, snapshot_from_parts, snapshot_parts)
from stockyard.session import materialize

HALF_DAY = dt.timedelta(hours=12)


def scheduled_runs(start: str | dt.datetime, end: str | dt.datetime,
                   every: dt.timedelta = HALF_DAY) -> list[dt.datetime]:
    """Run times from ``start`` to ``end``, both included."""
    run, last, runs = parse_ts(start), parse_ts(end), []
    while run <= last:
        runs.append(run)
        run += every
    return runs


def _seen(history: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """Rows that any run sees, with the number ``run`` of the first that does."""
    times = F.array(*map(ts_literal, runs))
    return (history.where(F.col("dt") <= ts_literal(runs[-1]))
            .withColumn("run", F.size(F.filter(times, lambda t: t < F.col("dt")))))


def _carried(parts: DataFrame, key: str, values: Sequence[str], n_runs: int) -> DataFrame:
    """Maxima up to each run of ``parts`` (one row a key and run), and the run ``until`` which
    they stand. No key has more rows than there are runs."""
    order = Window.partitionBy(key).orderBy("run")
    return parts.select(
        key, "run", F.coalesce(F.lead("run").over(order), F.lit(n_runs)).alias("until"),
        *[F.max(v).over(order).alias(v) for v in values])


#: What an item's stage depends on, each a maximum over the item's history.
EVIDENCE = ["place", "state", "op6_dt", "op5_dt"]


def positions_seen(inputs: OrderInputs, runs: Sequence[dt.datetime],
                   rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """Snapshot parts of every marketplace position, by the run that first sees their rows."""
    log = _seen(inputs.order_log.where("is_marketplace = 1"), runs)
    return log.groupBy("position_id", "run").agg(
        *[c.alias(name) for name, c in snapshot_parts(rules).items()])


def items_seen(inputs: OrderInputs, runs: Sequence[dt.datetime], rules: StageRules = DEFAULT_RULES,
               items: DataFrame | None = None) -> DataFrame:
    """:data:`EVIDENCE` of every item (of ``items``), by the run that first sees its rows."""

    def by_item(history: DataFrame, **values: Column) -> DataFrame:
        rows = _seen(history, runs)
        if items is not None:
            rows = rows.join(items, "item_id", "left_semi")
        return rows.groupBy("item_id", "run").agg(*[c.alias(name) for name, c in values.items()])

    is6, is5 = (F.col("prodtype_id").isin(list(t)) for t in (rules.op6_types, rules.op5_types))
    places = by_item(inputs.item_places.where("isdeleted = 0 AND mx != 0"), place=arg_max(["mx"], ["dt"]))
    states = by_item(inputs.item_states.where("state_id IS NOT NULL"), state=arg_max(["state_id"], ["dt"]))
    work = by_item(inputs.operations.where(is6 | is5), op6_dt=max_if("dt", is6), op5_dt=max_if("dt", is5))
    return (places.unionByName(states, allowMissingColumns=True)
            .unionByName(work, allowMissingColumns=True)
            .groupBy("item_id", "run").agg(*[F.max(v).alias(v) for v in EVIDENCE]))


def live_at_runs(positions: DataFrame, n_runs: int, rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """Live positions from rows of :func:`positions_seen`, each row with the runs it stands for."""
    carried = _carried(positions, "position_id", list(snapshot_parts(rules)), n_runs)
    return materialize(active_positions(snapshot_from_parts(carried, "run", "until"), rules),
                       "live-positions")


def decide_stages(live: DataFrame, seen: DataFrame, inputs: OrderInputs, n_runs: int,
                  rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """Stages of ``live`` positions by what runs have ``seen`` of their items, decided at each
    run with something new about an item."""
    every = (seen.unionByName(live.select("item_id", "run"), allowMissingColumns=True)
             .unionByName(live.where(F.col("until") < n_runs)
                          .select("item_id", F.col("until").alias("run")), allowMissingColumns=True))
    evidence = _carried(every.groupBy("item_id", "run").agg(*[F.max(v).alias(v) for v in EVIDENCE]),
                        "item_id", EVIDENCE, n_runs)
    known = evidence.select(
        "item_id", "run", "until", F.col("state.state_id").alias("state_id"),
        F.col("state.dt").alias("state_dt"), F.col("place.dt").alias("place_dt"), "op6_dt", "op5_dt",
        F.coalesce("place.mx", F.lit(0).cast("long")).alias("mx"))
    known = lookup(known, inputs.dim_place, "mx", "mx", {"mx_type_id": "mx_type_id"}, default=0,
                   rows=inputs.dim_place_rows)
    standing = live.withColumnsRenamed({"run": "begun", "until": "ended"})
    decided = (standing.join(known, "item_id")
               .where("run >= begun AND run < ended").drop("begun", "ended"))
    return claim_stages(decided, rules, run=["run"], carry=["until"])


def stages_at_runs(inputs: OrderInputs, runs: Sequence[dt.datetime],
                   rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """``run, until`` and the report's columns: each row stands in the reports of the runs
    from number ``run`` up to, not including, ``until`` of ``runs`` (ascending times)."""
    live = live_at_runs(positions_seen(inputs, runs, rules), len(runs), rules)
    seen = items_seen(inputs, runs, rules, live.select("item_id").distinct())
    return decide_stages(live, seen, inputs, len(runs), rules)


def report_changes(stages: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """Report rows that were inserted, updated or deleted at each run, from rows of
    :func:`stages_at_runs`. Before the first run the report is empty."""
    values = ["item_id", "mx", "stage", "dt_stage", "delivery_dt"]
    order, times = Window.partitionBy("position_id").orderBy("run"), F.array(*map(ts_literal, runs))
    row = F.struct(*values)
    beside = stages.select(
        "position_id", "run", "until", row.alias("row"), F.lag(row).over(order).alias("old"),
        F.coalesce(F.lag("until").over(order) == F.col("run"), F.lit(False)).alias("stood"),
        F.coalesce(F.lead("run").over(order) == F.col("until"), F.lit(False)).alias("stays"))
    came = beside.where(~F.col("stood") | ~F.col("row").eqNullSafe(F.col("old"))).select(
        "run", "position_id", F.when(F.col("stood"), "update").otherwise("insert").alias("change"), "row.*")
    gone = beside.where(~F.col("stays") & (F.col("until") < len(runs))).select(
        F.col("until").alias("run"), "position_id", F.lit("delete").alias("change"))
    return (came.unionByName(gone, allowMissingColumns=True)
            .withColumn("run", F.get(times, F.col("run"))))


def stage_moves(stages: DataFrame) -> DataFrame:
    """``position_id`` with stage and stage time at the first and at the second of two runs."""

    def at(run: int) -> Column:
        inside = (F.col("run") <= run) & (F.col("until") > run)
        return F.max(F.when(inside, F.struct("stage", "dt_stage")))

    return (stages.groupBy("position_id").agg(at(0).alias("a"), at(1).alias("b"))
            .select("position_id", F.col("a.stage").alias("stage_from"),
                    F.col("b.stage").alias("stage_to"), F.col("a.dt_stage").alias("dt_stage_from"),
                    F.col("b.dt_stage").alias("dt_stage_to")))


def stage_history(stages: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """Unbroken stretches of runs at which a position has one stage.

    A run that lacks the position ends its stretch; a changed item, place, stage time or
    delivery date does not.
    """
    order = Window.partitionBy("position_id").orderBy("run")
    same = (F.lag("stage").over(order) == F.col("stage")) & (F.lag("until").over(order) == F.col("run"))
    times = F.array(*map(ts_literal, runs))
    return (stages.select("position_id", "run", "until", "stage",
                          (~F.coalesce(same, F.lit(False))).cast("int").alias("new"))
            .withColumn("stretch", F.sum("new").over(order))
            .groupBy("position_id", "stretch")
            .agg(F.min("run").alias("run"), F.max("until").alias("until"), F.max("stage").alias("stage"))
            .select("position_id", F.get(times, F.col("run")).alias("first_run"),
                    F.get(times, F.col("until") - 1).alias("last_run"), "stage",
                    (F.col("until") - F.col("run")).cast("long").alias("runs")))
