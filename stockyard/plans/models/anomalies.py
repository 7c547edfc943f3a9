"""Anomaly scores for employee-days of turnstile passes.

Each employee-day gets a few counts that forgotten passes, shared badges and
faulty gates distort: passes, the entry/exit imbalance, offices visited,
repeated swipes within a few seconds, and entries not followed by an exit.
Each count is compared with its staff-wide median and spread (median
absolute deviation, from approximate percentiles); the score is the sum of
the positive robust z-scores, and ``reason`` names the largest contributor.
Everything is aggregations plus one global percentile pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.plans.workforce.passes import duplicate_swipes, unpaired_entries

FEATURES = ["passes", "imbalance", "offices", "quick_repeats", "unpaired_entries"]


def employee_day_features(turnstile: DataFrame) -> DataFrame:
    base = (turnstile.groupBy("employee_id", F.to_date("dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("passes"),
                 F.abs(F.count(F.when(F.col("is_in") == 1, 1))
                       - F.count(F.when(F.col("is_in") == 0, 1))).alias("imbalance"),
                 F.count_distinct("office_id").alias("offices")))
    quick = (duplicate_swipes(turnstile).where(F.col("gap_seconds").isNotNull())
             .groupBy("employee_id", F.to_date("dt").alias("day"))
             .agg(F.count(F.lit(1)).alias("quick_repeats")))
    unpaired = (unpaired_entries(turnstile)
                .groupBy("employee_id", F.to_date("dt").alias("day"))
                .agg(F.count(F.lit(1)).alias("unpaired_entries")))
    out = (base.join(quick, ["employee_id", "day"], "left")
           .join(unpaired, ["employee_id", "day"], "left"))
    return out.fillna(0, subset=["quick_repeats", "unpaired_entries"])


def turnstile_anomaly_scores(turnstile: DataFrame) -> DataFrame:
    feats = employee_day_features(turnstile).cache()
    medians = feats.agg(*[F.percentile_approx(f, 0.5, 10_000).alias(f) for f in FEATURES]).first()
    spread_aggs = [F.percentile_approx(F.abs(F.col(f) - F.lit(float(medians[f] or 0))), 0.5, 10_000)
                   .alias(f) for f in FEATURES]
    mads = feats.agg(*spread_aggs).first()
    z = {}
    for f in FEATURES:
        med, mad = float(medians[f] or 0), float(mads[f] or 0)
        scale = 1.4826 * mad if mad > 0 else 1.0
        z[f] = F.greatest((F.col(f) - F.lit(med)) / F.lit(scale), F.lit(0.0))
    scored = feats.select("employee_id", "day", *FEATURES,
                          *[z[f].alias(f"z_{f}") for f in FEATURES])
    score = reduce(lambda a, b: a + b, [F.col(f"z_{f}") for f in FEATURES])
    top = F.greatest(*[F.col(f"z_{f}") for f in FEATURES])
    reason = F.lit(None).cast("string")
    for f in reversed(FEATURES):
        reason = F.when(F.col(f"z_{f}") == top, F.lit(f)).otherwise(reason)
    return scored.select("employee_id", "day", *FEATURES, score.alias("score"),
                         F.when(top > 0, reason).alias("reason"))
