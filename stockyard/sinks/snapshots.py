"""Append-only snapshot tables with an exactly-once ledger per run key.

A run (for example one ``as_of`` of an hourly report) appends its rows once.
Rows of a batch of runs go to a new attempt folder, partitioned by run key;
after the data commits, a manifest listing the batch's run keys is written
to the same attempt. The ledger is the set of run keys in committed
manifests, so:

* a retried or resumed job skips run keys that are already in the ledger;
* a job stopped midway leaves an attempt without a committed manifest,
  which readers ignore, and its run keys are written again next time;
* runs that produced no rows are still recorded (the manifest lists them).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockyard.sinks.files import committed, exists, list_dirs

RUN_KEY = "run_key"
_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = StructType([StructField(RUN_KEY, StringType(), False)])


def _attempts(spark: SparkSession, root: str) -> list[str]:
    return [f"{root.rstrip('/')}/{n}" for n in list_dirs(spark, root) if n.startswith("attempt=")]


def _committed_attempts(spark: SparkSession, root: str) -> list[str]:
    return [a for a in _attempts(spark, root) if committed(spark, f"{a}/{_MANIFEST}")]


def written_runs(spark: SparkSession, root: str) -> dict[str, str]:
    """Run key -> attempt folder holding its rows (first committed attempt wins)."""
    attempts = _committed_attempts(spark, root)
    if not attempts:
        return {}
    manifests = (spark.read.schema(_MANIFEST_SCHEMA)
                 .json([f"{a}/{_MANIFEST}" for a in attempts])
                 .withColumn("attempt", F.regexp_extract(F.input_file_name(), r"(attempt=[^/]+)", 1))
                 .groupBy(RUN_KEY).agg(F.min("attempt").alias("attempt"))
                 .collect())
    return {r[RUN_KEY]: f"{root.rstrip('/')}/{r['attempt']}" for r in manifests}


def append_runs(df: DataFrame, root: str, run_keys: list[str]) -> list[str]:
    """Append the rows of ``run_keys`` not yet written; ``df`` carries a ``run_key`` column.

    Returns the run keys that were written by this call.
    """
    spark = df.sparkSession
    done = written_runs(spark, root)
    todo = [k for k in run_keys if k not in done]
    if not todo:
        return []
    attempt = f"{root.rstrip('/')}/attempt={uuid.uuid4().hex}"
    (df.where(F.col(RUN_KEY).isin(todo))
     .write.mode("errorifexists").partitionBy(RUN_KEY).parquet(f"{attempt}/data"))
    (spark.createDataFrame([(k,) for k in todo], _MANIFEST_SCHEMA)
     .coalesce(1).write.mode("errorifexists").json(f"{attempt}/{_MANIFEST}"))
    return todo


def read_snapshots(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed rows of the snapshot table, one copy per run key."""
    runs = written_runs(spark, root)
    paths = []
    for key, attempt in sorted(runs.items()):
        path = f"{attempt}/data/{RUN_KEY}={key}"
        if committed(spark, f"{attempt}/data") and exists(spark, path):
            paths.append(path)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)

