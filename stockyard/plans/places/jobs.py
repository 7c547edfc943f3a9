"""Storage-place jobs: read the tables under ``root`` and return one result each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans.places import fifo, flow
from stockyard.plans.places import places as pl
from stockyard.sources.dictionaries import check_dictionary
from stockyard.sources.tables import read_table


def _dim_place(spark, root):
    dim = read_table(spark, root, "dim_place")
    return dim, check_dictionary(dim, "dim_place").rows


def place_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    dim, rows = _dim_place(spark, root)
    return pl.place_occupancy(read_table(spark, root, "item_places"), dim, rows)


def place_type_item_counts_job(spark: SparkSession, root: str) -> DataFrame:
    dim, rows = _dim_place(spark, root)
    return pl.place_type_item_counts(read_table(spark, root, "item_places"), dim, rows)


def item_moves_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    dim, rows = _dim_place(spark, root)
    return pl.item_moves_per_day(read_table(spark, root, "item_places"), dim, rows)


def item_place_at_operation_job(spark: SparkSession, root: str) -> DataFrame:
    return pl.item_place_at_operation(read_table(spark, root, "operations"),
                                      read_table(spark, root, "item_places"))


def item_state_at_operation_job(spark: SparkSession, root: str) -> DataFrame:
    return pl.item_state_at_operation(read_table(spark, root, "operations"),
                                      read_table(spark, root, "item_states"))


def storage_flow_job(spark: SparkSession, root: str) -> DataFrame:
    dim, rows = _dim_place(spark, root)
    return flow.storage_flow(read_table(spark, root, "item_places"), dim, rows)


def storage_fifo_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    return fifo.storage_fifo_breaks(read_table(spark, root, "item_places"))
