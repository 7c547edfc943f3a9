"""Fulfilment stages of live marketplace order positions.

Pipeline (each step a lazy DataFrame):

1. :func:`order_position_snapshot` -- one row per marketplace position with
   its latest item and status (by ``log_id``), last change, start time (last
   status 18) and delivery date, each column taken independently.
2. :func:`active_positions` -- positions with an item, a non-final status and
   a start time.
3. :func:`item_last_place` / :func:`positions_with_place` -- the item's
   current storage place (cancelled moves and moves to no place removed
   before the latest move is chosen).
4. :func:`item_stage_evidence` -- per item, the latest state, place, place
   type and the latest times of the two operation groups that decide stages.
5. :func:`assign_stages` -- the priority cascade 9, 8, 7, 3, 6, 5, 4, 2, 1.
   Rules 9 and 8 claim the item's smallest unclaimed position; rules 6 and 5
   claim the unclaimed position with the greatest start strictly before the
   operation time; status rules claim every remaining position with the
   status. A position keeps its first claim; unclaimed positions are absent.

Scale notes. Latest-value steps are aggregations (partial aggregation before
the shuffle, so a hot key costs nothing extra). The cascade never ranks all
positions of an item in one task: a salted top-k keeps at most 2, 3 and 4
candidates per item for the item-level rules, claims are resolved over those
short arrays, and the claims join back on the unique ``position_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.lookup import lookup
from stockyard.functions.time import epoch_seconds
from stockyard.session import materialize
from stockyard.operators.latest import arg_max, max_if
from stockyard.operators.topk import top_k
from stockyard.sources.dictionaries import check_dictionary
from stockyard.sources.tables import read_table


@dataclass(frozen=True)
class StageRules:
    """Codes of the stage rules, in the order the cascade applies them."""

    start_status: int = 18
    final_statuses: tuple[int, ...] = (1, 8, 14)
    # Stage 9: the item's latest state is one of these codes.
    state_codes: tuple[str, ...] = ("FTC", "FIS")
    # Stage 8: the type of the item's current place is one of these.
    place_types: tuple[int, ...] = (1106, 1107)
    # Status rules before the operation rules: (stage, status).
    early_status: tuple[tuple[int, int], ...] = ((7, 27), (3, 36))
    # Operation rules: stage 6 then stage 5, with their operation types.
    op6_types: tuple[int, ...] = (16021, 30001)
    op5_types: tuple[int, ...] = (1004, 1204, 1007)
    # Status rules after the operation rules: (stage, status).
    late_status: tuple[tuple[int, int], ...] = ((4, 23), (2, 18), (1, 4))
    salt_buckets: int = field(default=64)


DEFAULT_RULES = StageRules()

REPORT_COLUMNS = ["item_id", "position_id", "mx", "stage", "dt_stage", "delivery_dt"]
PWP_COLUMNS = ["item_id", "position_id", "status_id", "mx", "dt", "dt_start", "delivery_dt"]


# --------------------------------------------------------------------------- snapshots

def snapshot_parts(rules: StageRules = DEFAULT_RULES) -> dict[str, F.Column]:
    """The snapshot's aggregates by name. All are maxima, so the snapshot of several sets of
    rows is made of the maxima of theirs."""
    return {
        "item": arg_max(["item_id"], ["log_id"], where=F.col("item_id").isNotNull()),
        "status": arg_max(["status_id"], ["log_id"]),
        "dt": F.max("dt"),
        "dt_start": max_if("dt", F.col("status_id") == rules.start_status),
        "delivery_dt": F.max("delivery_dt")}


def snapshot_from_parts(parts: DataFrame, *carry: str) -> DataFrame:
    """The snapshot from rows of :func:`snapshot_parts`, with the columns ``carry``."""
    return parts.select(
        F.coalesce(F.col("item.item_id"), F.lit(0).cast("long")).alias("item_id"), "position_id",
        F.col("status.status_id").alias("status_id"), "dt", "dt_start", "delivery_dt", *carry)


def order_position_snapshot(order_log: DataFrame, rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """Latest item, status, change time, start time and delivery date per position.

    Only marketplace rows count. ``item_id`` comes from the greatest ``log_id``
    among rows with a non-NULL item (0 if none), ``status_id`` from the greatest
    ``log_id``; ties on ``log_id`` go to the greatest value. Repeated rows
    change nothing.
    """
    return snapshot_from_parts(
        order_log.where(F.col("is_marketplace") == 1).groupBy("position_id")
        .agg(*[c.alias(name) for name, c in snapshot_parts(rules).items()]))


def active_positions(snapshot: DataFrame, rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """Live positions: item assigned, latest status not final, started."""
    return snapshot.where((F.col("item_id") > 0)
                          & ~F.col("status_id").isin(list(rules.final_statuses))
                          & F.col("dt_start").isNotNull())


def item_last_place(item_places: DataFrame) -> DataFrame:
    """Current place per item: latest valid move (ties: greatest ``mx``)."""
    return (item_places.where((F.col("isdeleted") == 0) & (F.col("mx") != 0))
            .groupBy("item_id")
            .agg(arg_max(["mx"], ["dt"]).alias("_p"))
            .select("item_id", F.col("_p.mx").alias("mx"), F.col("_p.dt").alias("dt_max")))


def positions_with_place(active: DataFrame, last_place: DataFrame) -> DataFrame:
    """Live positions with their item's current place (0 when it has none)."""
    places = last_place.select("item_id", F.col("mx").alias("_mx"))
    return (active.join(places, "item_id", "left")
            .select("item_id", "position_id", "status_id",
                    F.coalesce("_mx", F.lit(0).cast("long")).alias("mx"),
                    "dt", "dt_start", "delivery_dt"))


def item_latest_state(item_states: DataFrame) -> DataFrame:
    """Latest non-NULL state code per item, exactly as stored (ties: greatest code)."""
    return (item_states.where(F.col("state_id").isNotNull())
            .groupBy("item_id")
            .agg(arg_max(["state_id"], ["dt"]).alias("_s"))
            .select("item_id", F.col("_s.state_id").alias("state_id"),
                    F.col("_s.dt").alias("dt_max")))


def operation_group_times(operations: DataFrame, rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """Per item, the latest time of each stage-relevant operation group (one scan)."""
    g6, g5 = list(rules.op6_types), list(rules.op5_types)
    return (operations.where(F.col("prodtype_id").isin(g6 + g5))
            .groupBy("item_id")
            .agg(max_if("dt", F.col("prodtype_id").isin(g6)).alias("op6_dt"),
                 max_if("dt", F.col("prodtype_id").isin(g5)).alias("op5_dt")))


def item_stage_evidence(pwp: DataFrame, latest_state: DataFrame, last_place: DataFrame,
                        dim_place: DataFrame, op_times: DataFrame,
                        dim_place_rows: int | None = None) -> DataFrame:
    """One row per item of the live positions with everything its stage depends on."""
    items = pwp.select("item_id").distinct()
    ev = (items
          .join(latest_state.select("item_id", "state_id", F.col("dt_max").alias("state_dt")),
                "item_id", "left")
          .join(last_place.select("item_id", F.col("mx").alias("_mx"),
                                  F.col("dt_max").alias("place_dt")), "item_id", "left")
          .join(op_times, "item_id", "left")
          .withColumn("mx", F.coalesce("_mx", F.lit(0).cast("long"))))
    ev = lookup(ev, dim_place, "mx", "mx", {"mx_type_id": "mx_type_id"}, default=0,
                rows=dim_place_rows)
    return ev.select("item_id", "state_id", "state_dt", "mx", "mx_type_id", "place_dt",
                     "op6_dt", "op5_dt")


# --------------------------------------------------------------------------- cascade

def _first_not_in(arr, taken: list) -> F.Column:
    def keep(p):
        cond = F.lit(True)
        for t in taken:
            cond = cond & (t.isNull() | (p != t))
        return cond
    return F.get(F.filter(arr, keep), 0)


def assign_stages(pwp: DataFrame, evidence: DataFrame,
                  rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """Apply the stage cascade; returns the report columns, one row per claimed position."""
    return claim_stages(pwp.join(evidence.drop("mx"), "item_id", "left"), rules)


def claim_stages(known: DataFrame, rules: StageRules = DEFAULT_RULES, run: Sequence[str] = (),
                 carry: Sequence[str] = ()) -> DataFrame:
    """The cascade over positions that stand beside their item's evidence.

    Items of different ``run`` values are decided apart; those columns and ``carry`` stay.
    """
    run = list(run)
    x = known.select(
        *run, *carry, "item_id", "position_id", "status_id", "mx", "dt", "dt_start", "delivery_dt",
        F.coalesce(F.col("state_id").isin(list(rules.state_codes)), F.lit(False)).alias("state_q"),
        "state_dt",
        F.coalesce(F.col("mx_type_id").isin(list(rules.place_types)), F.lit(False)).alias("place_q"),
        "place_dt", "op6_dt", "op5_dt")
    early = [s for _, s in rules.early_status]
    not_early = ~F.col("status_id").isin(early) if early else F.lit(True)
    x = x.withColumns({
        "item_q": F.col("state_q") | F.col("place_q"),
        "elig6": not_early & F.col("op6_dt").isNotNull() & (F.col("dt_start") < F.col("op6_dt")),
        "elig5": not_early & F.col("op5_dt").isNotNull() & (F.col("dt_start") < F.col("op5_dt")),
    })
    # Two branches read these rows (the candidate ranking and the final join);
    # writing them once to the shared folder computes the evidence joins once.
    x = materialize(x, "stage-candidates")

    # Candidate positions per item for the item-level rules. Rule 8 can lose
    # one position to rule 9, rule 6 two to rules 9 and 8, rule 5 three.
    # All three rankings run as one salted top-k over (item, rule kind): each
    # eligible position contributes one row per rule it is eligible for, with
    # a common ascending sort key (start time descending for the operation
    # rules, then position id).
    neg_start = -epoch_seconds("dt_start")
    entries = F.array(
        F.when(F.col("item_q"), F.struct(F.lit(0).alias("kind"), F.lit(0).cast("long").alias("o1"))),
        F.when(F.col("elig6"), F.struct(F.lit(6).alias("kind"), neg_start.alias("o1"))),
        F.when(F.col("elig5"), F.struct(F.lit(5).alias("kind"), neg_start.alias("o1"))))
    cand_src = (x.where(F.col("item_q") | F.col("elig6") | F.col("elig5"))
                .select(*run, "item_id", "position_id", "state_q", "place_q",
                        F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
                .select(*run, "item_id", "position_id", "state_q", "place_q", "_e.kind", "_e.o1"))
    limit = F.when(F.col("kind") == 0, 2).when(F.col("kind") == 6, 3).otherwise(4)
    cands = (top_k(cand_src, [*run, "item_id", "kind"], [F.col("o1").asc(), F.col("position_id").asc()],
                   4, rank_col="r", salt_buckets=rules.salt_buckets)
             .where(F.col("r") <= limit))

    per_item = cands.groupBy(*run, "item_id").agg(
        F.max("state_q").alias("state_q"),
        F.max("place_q").alias("place_q"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("kind") == 0, F.struct("r", "position_id")))),
                    lambda s: s.getField("position_id")).alias("small"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("kind") == 6, F.struct("r", "position_id")))),
                    lambda s: s.getField("position_id")).alias("op6"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("kind") == 5, F.struct("r", "position_id")))),
                    lambda s: s.getField("position_id")).alias("op5"),
    )
    c9 = F.when(F.col("state_q"), F.get(F.col("small"), 0))
    per_item = per_item.withColumn("c9", c9)
    per_item = per_item.withColumn(
        "c8", F.when(F.col("place_q"), _first_not_in(F.col("small"), [F.col("c9")])))
    per_item = per_item.withColumn("c6", _first_not_in(F.col("op6"), [F.col("c9"), F.col("c8")]))
    per_item = per_item.withColumn(
        "c5", _first_not_in(F.col("op5"), [F.col("c9"), F.col("c8"), F.col("c6")]))
    claims = (per_item
              .select(*run, F.explode(F.array(
                  F.struct(F.col("c9").alias("position_id"), F.lit(9).alias("claim")),
                  F.struct(F.col("c8").alias("position_id"), F.lit(8).alias("claim")),
                  F.struct(F.col("c6").alias("position_id"), F.lit(6).alias("claim")),
                  F.struct(F.col("c5").alias("position_id"), F.lit(5).alias("claim")))).alias("c"))
              .select(*run, "c.position_id", "c.claim")
              .where(F.col("position_id").isNotNull()))

    y = x.join(claims, [*run, "position_id"], "left")
    claim, status = F.col("claim"), F.col("status_id")
    branches = [(claim == 9, 9, F.col("state_dt")), (claim == 8, 8, F.col("place_dt"))]
    branches += [(status == s, st, F.col("dt")) for st, s in rules.early_status]
    branches += [(claim == 6, 6, F.col("op6_dt")), (claim == 5, 5, F.col("op5_dt"))]
    branches += [(status == s, st, F.col("dt")) for st, s in rules.late_status]
    stage, dt_stage = F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz")
    for cond, st, t in reversed(branches):
        stage = F.when(cond, F.lit(st).cast("long")).otherwise(stage)
        dt_stage = F.when(cond, t).otherwise(dt_stage)
    return (y.select(*run, *carry, "item_id", "position_id", "mx", stage.alias("stage"),
                     dt_stage.alias("dt_stage"), "delivery_dt")
            .where(F.col("stage").isNotNull()))


# --------------------------------------------------------------------------- compositions

@dataclass
class OrderInputs:
    order_log: DataFrame
    item_places: DataFrame
    item_states: DataFrame
    operations: DataFrame
    dim_place: DataFrame
    dim_place_rows: int | None = None

    def up_to(self, as_of) -> "OrderInputs":
        """The histories as they stood at ``as_of`` (rows with ``dt <= as_of``)."""
        from stockyard.functions.time import ts_literal
        cut = F.col("dt") <= ts_literal(as_of)
        return OrderInputs(self.order_log.where(cut), self.item_places.where(cut),
                           self.item_states.where(cut), self.operations.where(cut),
                           self.dim_place, self.dim_place_rows)


def read_order_inputs(spark: SparkSession, root: str, validate: bool = True) -> OrderInputs:
    """Read the four histories and ``dim_place``; reject a repeated place key."""
    dim_place = read_table(spark, root, "dim_place")
    rows = check_dictionary(dim_place, "dim_place").rows if validate else None
    return OrderInputs(read_table(spark, root, "order_log"), read_table(spark, root, "item_places"),
                       read_table(spark, root, "item_states"), read_table(spark, root, "operations"),
                       dim_place, rows)


class OrderStagePlan:
    """All intermediate results of one order-stage computation.

    The live positions are written to the shared folder; every later step is a lazy
    DataFrame. The cascade runs only when ``report`` is first used, since it writes its input
    there too.
    """

    def __init__(self, inputs: OrderInputs, rules: StageRules = DEFAULT_RULES):
        self.rules = rules
        self.snapshot = order_position_snapshot(inputs.order_log, rules)
        # Written once, so that all that follows reads the order log a single time.
        self.active = materialize(active_positions(self.snapshot, rules), "live-positions")
        # Histories are grouped before they meet the live positions: only one row per item and
        # input split is then shuffled and sorted, and not every row of the history.
        self.last_place = item_last_place(inputs.item_places)
        self.pwp = positions_with_place(self.active, self.last_place)
        self.latest_state = item_latest_state(inputs.item_states)
        self.op_times = operation_group_times(inputs.operations, rules)
        self.evidence = item_stage_evidence(self.pwp, self.latest_state, self.last_place,
                                            inputs.dim_place, self.op_times,
                                            inputs.dim_place_rows)

    @cached_property
    def report(self) -> DataFrame:
        return assign_stages(self.pwp, self.evidence, self.rules)


def plan_order_stages(inputs: OrderInputs, rules: StageRules = DEFAULT_RULES) -> OrderStagePlan:
    return OrderStagePlan(inputs, rules)


def order_stage_report(inputs: OrderInputs, rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """The order-stage report: one row per claimed live marketplace position."""
    return plan_order_stages(inputs, rules).report


def stage_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("stage").agg(F.count(F.lit(1)).alias("positions"))


def unstaged_positions(pwp: DataFrame, report: DataFrame) -> DataFrame:
    """Live positions no rule claims (data-quality follow-up)."""
    return pwp.join(report.select("position_id"), "position_id", "left_anti").select(*PWP_COLUMNS)


def shared_item_positions(active: DataFrame) -> DataFrame:
    """Items held by two or more live positions, with the sorted position ids."""
    return (active.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.sort_array(F.collect_list("position_id")).alias("position_ids"))
            .where(F.col("positions") >= 2))


def operation_position_asof(active: DataFrame, operations: DataFrame,
                            types: tuple[int, ...] = (16021, 30001)) -> DataFrame:
    """Each item's latest operation of ``types`` matched to its live position that
    started most recently before it (ties: smallest position id)."""
    op = (operations.where(F.col("prodtype_id").isin(list(types)))
          .groupBy("item_id").agg(F.max("dt").alias("op_dt")))
    cand = (active.select("item_id", "position_id", "dt_start")
            .join(op, "item_id")
            .where(F.col("dt_start") < F.col("op_dt")))
    best = cand.groupBy("item_id", "op_dt").agg(
        F.max(F.struct(F.col("dt_start"), (-F.col("position_id")).alias("neg"))).alias("b"))
    return best.select("item_id", "op_dt", (-F.col("b.neg")).alias("position_id"),
                       F.col("b.dt_start").alias("dt_start"))


def delivery_backlog(report: DataFrame) -> DataFrame:
    return report.groupBy("delivery_dt", "stage").agg(F.count(F.lit(1)).alias("positions"))


def sample_for_audit(report: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Independent Bernoulli sample of report rows, reproducible for a seed.

    The draw is a hash of ``position_id`` and the seed, so the same seed keeps
    the same rows however the data is partitioned; every stage is sampled at
    the same rate, so stages appear in proportion.
    """
    scale = float(1 << 53)
    u = F.pmod(F.xxhash64(F.col("position_id"), F.lit(int(seed))), F.lit(1 << 53)) / F.lit(scale)
    return report.where(u < F.lit(float(fraction)))
