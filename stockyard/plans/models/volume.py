"""Hourly operation-volume forecast per operation group, for staffing.

The forecast for an hour is the mean count of the same hour of the week
over the last ``k`` weeks before the training cutoff. ``k`` is chosen by a
back-test: the week just before the cutoff is predicted from the weeks
before it, for every candidate ``k``, and the ``k`` with the smallest
absolute error wins. ``k = 1`` is the "same hour last week" forecast, so the
chosen model never does worse than it on the back-test week.

Everything is aggregations and equi-joins on (group, hour): the target grid
is built by exploding an hour sequence per operation group (a handful of
rows), and lagged counts are joined on the hour shifted by whole weeks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import parse_ts, ts_literal
from stockyard.plans.workforce.work import hourly_volume

TRAIN_END = "2026-11-24 00:00:00"
HORIZON_HOURS = 7 * 24
CANDIDATE_WEEKS = (1, 2, 3, 4)


def _grid(groups: DataFrame, start: _dt.datetime, hours: int) -> DataFrame:
    """One row per group and hour of ``[start, start + hours)``."""
    end = start + _dt.timedelta(hours=hours - 1)
    return groups.select("ProdTypePart_id", F.explode(F.sequence(
        ts_literal(start), ts_literal(end), F.expr("INTERVAL 1 HOUR"))).alias("hour"))


def _with_lags(grid: DataFrame, counts: DataFrame, max_weeks: int) -> DataFrame:
    """Add ``lag_1 .. lag_max`` = count of the same hour ``k`` weeks earlier (0 if none)."""
    out = grid
    for k in range(1, max_weeks + 1):
        lagged = counts.select("ProdTypePart_id", (F.col("hour") + F.expr(
            f"INTERVAL {7 * k} DAYS")).alias("hour"), F.col("operations").alias(f"lag_{k}"))
        out = (out.join(lagged, ["ProdTypePart_id", "hour"], "left")
               .withColumn(f"lag_{k}", F.coalesce(f"lag_{k}", F.lit(0)).cast("double")))
    return out


def _mean_of(k: int) -> Column:
    return sum((F.col(f"lag_{i}") for i in range(1, k + 1)), F.lit(0.0)) / F.lit(float(k))


def choose_weeks(counts: DataFrame, groups: DataFrame, train_end: _dt.datetime,
                 candidates=CANDIDATE_WEEKS) -> int:
    """The candidate ``k`` with the least absolute error on the last training week."""
    start = train_end - _dt.timedelta(days=7)
    grid = _grid(groups, start, HORIZON_HOURS)
    actual = counts.select("ProdTypePart_id", "hour", F.col("operations").alias("_actual"))
    test = (_with_lags(grid, counts, max(candidates))
            .join(actual, ["ProdTypePart_id", "hour"], "left")
            .withColumn("_actual", F.coalesce("_actual", F.lit(0)).cast("double")))
    errors = test.agg(*[F.sum(F.abs(_mean_of(k) - F.col("_actual"))).alias(f"e{k}")
                        for k in candidates]).first()
    return min(candidates, key=lambda k: (errors[f"e{k}"] or 0.0, k))


def operations_volume_forecast(operations: DataFrame, dim_prodtype: DataFrame,
                               train_end=TRAIN_END, horizon_hours: int = HORIZON_HOURS,
                               candidates=CANDIDATE_WEEKS) -> DataFrame:
    """``hour, ProdTypePart_id, forecast`` for every hour of the horizon after ``train_end``."""
    if horizon_hours > HORIZON_HOURS:
        raise ValueError("the horizon is at most one week, so every lag lies in the training data")
    train_end = parse_ts(train_end)
    train = operations.where(F.col("dt") < ts_literal(train_end))
    counts = hourly_volume(train, dim_prodtype).cache()
    groups = counts.select("ProdTypePart_id").distinct()
    k = choose_weeks(counts, groups, train_end, candidates)
    out = _with_lags(_grid(groups, train_end, horizon_hours), counts, k)
    return out.select("hour", "ProdTypePart_id",
                      F.greatest(_mean_of(k), F.lit(0.0)).alias("forecast"))
