"""Reading the input tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.sources.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared schema.

    Only the columns a query later selects are read (Parquet column pruning),
    and filters written on raw columns are pushed into the scan.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
