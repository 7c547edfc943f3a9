"""Structured Streaming building blocks: log sources and an exactly-once keyed table.

Sources read a log folder (or a single Parquet file) as a stream of files
with the declared schema, so new files are picked up as they land.

:class:`KeyedTableSink` is a ``foreachBatch`` sink for a streaming
aggregation in update mode. Every micro-batch carries the new absolute value
of each changed key and is written as plain Parquet under its batch id; the
table is the value of the latest batch for every key. A batch that is run
again after a restart writes the same values, which changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockyard.sinks.files import committed, is_dir, list_dirs
from stockyard.sinks.refresh import VERSION_PREFIX
from stockyard.sources.schemas import INPUTS
from stockyard.sources.tables import table_path


def stream_log(spark: SparkSession, root: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of log ``name`` under ``root`` (a folder or one file)."""
    path = table_path(root, name)
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def batch_done(spark: SparkSession, table: str, batch_id: int) -> bool:
    """True when a version of ``table`` for ``batch_id`` has committed."""
    prefix = f"{VERSION_PREFIX}{batch_version(batch_id)}"
    return any(committed(spark, f"{table.rstrip('/')}/{n}")
               for n in list_dirs(spark, table) if n.startswith(prefix))


class KeyedTableSink:
    """A table of the columns of ``schema``, one row for each value of ``keys``."""

    def __init__(self, table: str, keys: list[str], schema: StructType):
        self.table, self.keys, self.schema = table.rstrip("/"), list(keys), schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*self.schema.fieldNames()).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch").parquet(self.table))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table after all batches, or as it stood ``before`` a batch."""
        if not is_dir(spark, self.table):
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(StructType([*self.schema.fields, StructField("batch", LongType())]))
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = F.max(F.struct("batch", *values)).alias("newest")
        table = rows.parquet(self.table)
        if before is not None:
            table = table.where(F.col("batch") < before)
        return (table.groupBy(*self.keys).agg(newest)
                .select(*[c if c in self.keys else F.col(f"newest.{c}").alias(c)
                          for c in self.schema.fieldNames()]))


def run_to_end(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
