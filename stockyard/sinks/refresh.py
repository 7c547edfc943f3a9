"""Full-refresh publication of a keyed report.

Each run writes a complete new version into its own folder; the current
report is the newest version whose write committed (Spark writes the
``_SUCCESS`` marker only at job commit). A run that fails midway leaves an
uncommitted folder that readers ignore, so the previous report stays readable
and unchanged, and no reader ever sees a half-written or empty table.

Old versions are kept; pruning them is a retention task for the table's
owner, not something a run does to folders it did not create.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockyard.sinks.files import committed, list_dirs

VERSION_PREFIX = "version="


def sorted_for_write(df: DataFrame, sort_by: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort so Parquet min/max statistics skip row groups by key."""
    ranged = (df.repartitionByRange(partitions, *sort_by) if partitions
              else df.repartitionByRange(*sort_by))
    return ranged.sortWithinPartitions(*sort_by)


def new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def publish_full_refresh(df: DataFrame, root: str, sort_by: list[str] | None = None,
                         partitions: int | None = None,
                         partition_by: list[str] | None = None,
                         version: str | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``root``; returns its path.

    ``version`` names the version explicitly (names must sort in publication
    order); by default it is the current UTC time plus a random suffix.
    """
    out = df if not sort_by else sorted_for_write(df, sort_by, partitions)
    name = f"{VERSION_PREFIX}{version}" if version else new_version_name()
    path = f"{root.rstrip('/')}/{name}"
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None."""
    names = [n for n in list_dirs(spark, root) if n.startswith(VERSION_PREFIX)]
    for name in sorted(names, reverse=True):
        path = f"{root.rstrip('/')}/{name}"
        if committed(spark, path):
            return path
    return None


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The published report (empty with ``schema`` when nothing was published yet)."""
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
