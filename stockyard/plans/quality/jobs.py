"""Data-quality jobs: read the tables under ``root`` and return one result each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans.quality import checks as qc
from stockyard.sources.tables import read_table


def dimension_misses_job(spark: SparkSession, root: str) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in (
        "item_places", "operations", "turnstile", "dim_place", "dim_employee", "dim_department",
        "dim_prodtype")}
    return qc.dimension_misses(t["item_places"], t["operations"], t["turnstile"], t["dim_place"],
                               t["dim_employee"], t["dim_department"], t["dim_prodtype"])


def duplicate_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return qc.duplicate_row_counts({n: read_table(spark, root, n) for n in qc.EVENT_LOGS})


def state_code_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return qc.state_code_anomalies(read_table(spark, root, "item_states"))
