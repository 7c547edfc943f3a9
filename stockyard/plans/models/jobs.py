"""Model-based jobs: read the tables under ``root`` and return one result each."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.time import parse_ts
from stockyard.plans.models import anomalies, clusters, shift_models, stage_forecast, volume
from stockyard.plans.orders import stages as st
from stockyard.plans.orders.runs import scheduled_runs, stages_at_runs
from stockyard.plans.shifts.shifts import DEFAULT_AS_OF
from stockyard.sources.dictionaries import load_dictionary
from stockyard.sources.tables import read_table


def _dim(spark, root, name):
    return load_dictionary(spark, root, name)


def operations_volume_forecast_job(spark: SparkSession, root: str,
                                   train_end=volume.TRAIN_END) -> DataFrame:
    return volume.operations_volume_forecast(read_table(spark, root, "operations"),
                                             _dim(spark, root, "dim_prodtype"), train_end)


def long_shift_risk_model_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return shift_models.long_shift_risk(read_table(spark, root, "turnstile"),
                                        read_table(spark, root, "operations"),
                                        _dim(spark, root, "dim_employee"), as_of)


def shift_length_forecast_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return shift_models.shift_length_forecast(read_table(spark, root, "turnstile"),
                                              _dim(spark, root, "dim_employee"), as_of)


def missing_exit_imputation_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return shift_models.missing_exit_imputation(read_table(spark, root, "turnstile"), as_of)


def turnstile_anomaly_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.turnstile_anomaly_scores(read_table(spark, root, "turnstile"))


def employee_work_clusters_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return clusters.employee_work_clusters(read_table(spark, root, "operations"),
                                           _dim(spark, root, "dim_prodtype"), as_of)


def stage_time_forecast_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """``as_of`` makes the forecast of a past moment; by default it is the latest change."""
    inputs = st.read_order_inputs(spark, root)
    if as_of is not None:
        inputs = inputs.up_to(as_of)
    run_time = parse_ts(as_of or inputs.order_log.agg(F.max("dt")).first()[0] or DEFAULT_AS_OF)
    times = scheduled_runs(run_time - timedelta(days=stage_forecast.LEARN_DAYS), run_time)
    active = st.active_positions(st.order_position_snapshot(inputs.order_log))
    return stage_forecast.stage_time_forecast(active, stages_at_runs(inputs, times), len(times), run_time)
