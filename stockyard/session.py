"""Session creation and the shared working folder.

Jobs that cut lineage or publish tables need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
library reads it from the session and never falls back to a machine-local
folder unless the session runs in local mode (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting), a fixed session zone so calendar dates never move,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "stockyard",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults (callers' settings win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext). Only a local-mode session without one gets a fresh folder
    under the system temp directory, which is then also set as the
    checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context appends a unique child folder; publish beside it.
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every "
            "executor can reach (for example on HDFS or object storage)")
    folder = tempfile.mkdtemp(prefix="stockyard-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def table_root(spark: SparkSession, name: str) -> str:
    """Folder under the shared directory where table ``name`` is published."""
    return f"{shared_dir(spark)}/tables/{name}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared directory for one run."""
    return f"{shared_dir(spark)}/scratch/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Cuts the lineage like a reliable checkpoint, but stores columns, so later
    readers prune to what they use; a lost executor re-reads the files
    instead of recomputing the inputs. The folder is new for every call.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
