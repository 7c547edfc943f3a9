"""Predicted time at which each live order position reaches its next fulfilment stage.

Positions are followed over the report runs of the last weeks. How long they took from each
stage to the next one is kept as a curve of approximate quantiles. A position that has already
waited some time is compared only with those that waited longer: the prediction is their median,
so it never lies before the run time. One that has waited longer than all others is due now.
Stages that nothing has left, and positions without a stage, use the curve over all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.time import seconds_between, ts_literal

QUANTILES = [i / 100 for i in range(101)]
#: Days of report runs that the forecast learns from.
LEARN_DAYS = 28


def stage_steps(stages: DataFrame) -> DataFrame:
    """``position_id, run, stage, since, seconds``: each stage that a position entered, and the
    time until it entered another one, from rows of report runs (NULL for its latest stage)."""
    order = Window.partitionBy("position_id").orderBy("run")
    entered = (stages.withColumn("old", F.lag("stage").over(order))
               .where(~F.col("old").eqNullSafe(F.col("stage"))))
    return entered.select("position_id", "run", "stage", F.col("dt_stage").alias("since"),
                          seconds_between("dt_stage", F.lead("dt_stage").over(order)).alias("seconds"))


def stage_time_forecast(active: DataFrame, stages: DataFrame, n_runs: int, run_time) -> DataFrame:
    """One row per position of ``active``; ``stage`` is NULL where the last run has none."""
    now = ts_literal(run_time)
    steps = stage_steps(stages)
    done = steps.where("seconds > 0")
    curve = F.percentile_approx("seconds", QUANTILES, 10_000)
    curves = done.groupBy("stage").agg(curve.alias("curve"), F.count("*").alias("samples"))
    # At most a hundred numbers, whatever the size of the log.
    overall = done.agg(curve.alias("curve")).first()["curve"] or [0]
    standing = stages.where(F.col("until") == n_runs).select("position_id")
    latest = (steps.join(standing, "position_id", "left_semi").groupBy("position_id")
              .agg(F.max_by(F.struct("stage", "since"), "run").alias("s")).select("position_id", "s.*"))
    live = (active.select("position_id", "item_id", "dt").join(latest, "position_id", "left")
            .join(curves, "stage", "left").withColumn("since", F.coalesce("since", "dt")))
    spent = seconds_between("since", now)
    longer = F.filter(F.coalesce("curve", F.lit(overall).cast("array<bigint>")), lambda q: q > spent)
    wait = F.coalesce(F.get(longer, F.floor(F.size(longer) / 2).cast("int")), spent).cast("long")
    return live.select("position_id", "item_id", "stage", "since", wait.alias("expected_seconds"),
                       F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
                       F.timestamp_add("SECOND", wait, F.col("since")).alias("predicted_next_dt"))
