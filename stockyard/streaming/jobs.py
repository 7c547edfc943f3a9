"""Streaming jobs over the logs: presence, position state, item places,
per-minute operation counts and long-shift alerts.

The keyed tables are streaming aggregations in update mode whose state lives
in the query checkpoint; their order-insensitive "latest value" aggregates
(``max`` of a struct) make the result independent of arrival order and
batch split, so late rows with an older time never replace newer state and
repeated rows change nothing.

Each ``*_job`` runs its stream over everything available now
(``availableNow``) with checkpoint and tables under ``out_root`` (default: a
folder under the session's shared folder named after the source), and
returns the resulting table. Running it again continues from the
checkpoint.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from stockyard.functions.time import truncate_to
from stockyard.operators.latest import arg_max
from stockyard.plans.orders.stages import item_last_place, order_position_snapshot
from stockyard.plans.shifts import shifts as sh
from stockyard.session import table_root
from stockyard.sinks.files import committed, list_dirs
from stockyard.sinks.refresh import publish_full_refresh, read_current
from stockyard.sources.dictionaries import load_validated_dictionaries
from stockyard.sources.schemas import (ITEM_PLACE, LONG_SHIFT_ALERTS, OPERATIONS_PER_MINUTE,
                                       POSITION_STATE, PRESENCE, TURNSTILE)
from stockyard.streaming.alert_changes import AlertChangeSink
from stockyard.streaming.keyed import KeyedTableSink, batch_done, batch_version, run_to_end, stream_log


def _home(spark: SparkSession, root: str, name: str, out_root: str | None) -> str:
    if out_root:
        return out_root.rstrip("/")
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return table_root(spark, f"streams/{name}/{tag}")


# --------------------------------------------------------------------------- aggregations

def presence(turnstile: DataFrame) -> DataFrame:
    """Latest pass per employee; an entry wins a tie with an exit."""
    agg = turnstile.groupBy("employee_id").agg(arg_max([], ["dt", "is_in"]).alias("_l"))
    return agg.select("employee_id", F.col("_l.dt").alias("last_dt"),
                      F.col("_l.is_in").cast("int").alias("last_is_in"))


def operations_per_minute(operations: DataFrame) -> DataFrame:
    return (operations.groupBy(truncate_to("dt", "MINUTE").alias("minute"), "prodtype_id")
            .agg(F.count(F.lit(1)).alias("operations")))


# --------------------------------------------------------------------------- keyed streams

def _keyed_stream(spark: SparkSession, root: str, log: str, name: str, aggregate, keys,
                  schema, out_root: str | None, max_files_per_trigger: int | None) -> DataFrame:
    home = _home(spark, root, name, out_root)
    sink = KeyedTableSink(f"{home}/table", keys, schema)
    result = aggregate(stream_log(spark, root, log, max_files_per_trigger))
    writer = result.writeStream.outputMode("update").foreachBatch(sink)
    run_to_end(writer, f"{home}/checkpoint")
    return sink.current(spark)


def turnstile_presence_stream_job(spark: SparkSession, root: str, out_root: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    return _keyed_stream(spark, root, "turnstile", "presence", presence, ["employee_id"],
                         PRESENCE, out_root, max_files_per_trigger)


def order_position_state_stream_job(spark: SparkSession, root: str, out_root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    return _keyed_stream(spark, root, "order_log", "position_state",
                         order_position_snapshot,
                         ["position_id"], POSITION_STATE, out_root, max_files_per_trigger)


def item_place_stream_job(spark: SparkSession, root: str, out_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    return _keyed_stream(spark, root, "item_places", "item_place", item_last_place, ["item_id"],
                         ITEM_PLACE, out_root, max_files_per_trigger)


def operations_per_minute_stream_job(spark: SparkSession, root: str, out_root: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute counts; a late row updates its own minute whenever it arrives.

    No watermark drops late rows: the state is one counter per minute and
    type, so it grows with the time span covered, not with the rows.
    """
    return _keyed_stream(spark, root, "operations", "operations_per_minute",
                         operations_per_minute, ["minute", "prodtype_id"],
                         OPERATIONS_PER_MINUTE, out_root, max_files_per_trigger)


# --------------------------------------------------------------------------- alerts

class LongShiftAlertSink:
    """``foreachBatch`` sink that keeps the current long-shift alert set.

    Each batch lands its passes (partitioned by day, idempotent per batch
    id), recomputes the open long shifts at the latest pass time over the
    look-back window of the landed passes (day partitions outside the window
    are pruned), publishes the alert set as a new version and appends the
    alerts that opened or closed to a change log.
    """

    def __init__(self, home: str, rollup: DataFrame, rules: sh.ShiftRules = sh.DEFAULT_SHIFT_RULES):
        self.home, self.rollup, self.rules = home, rollup, rules
        self.landing, self.landed = f"{home}/landing", f"{home}/landed"
        self.alerts, self.changes = f"{home}/alerts", f"{home}/changes"

    def _landed_tags(self, spark: SparkSession) -> dict[str, str]:
        """Batch version -> tag of its first committed landing attempt."""
        tags: dict[str, str] = {}
        for name in sorted(list_dirs(spark, self.landed)):
            if committed(spark, f"{self.landed}/{name}"):
                tags.setdefault(name[:13], name)
        return tags

    def _latest(self, spark: SparkSession):
        tags = self._landed_tags(spark)
        if not tags:
            return None
        paths = [f"{self.landed}/{t}" for t in tags.values()]
        return (spark.read.schema("batch string, max_dt timestamp_ntz").parquet(*paths)
                .agg(F.max("max_dt")).first()[0])

    def _landed(self, spark: SparkSession, since) -> DataFrame | None:
        """Passes of every landed batch from day ``since`` on (partitions pruned)."""
        tags = self._landed_tags(spark)
        if not tags:
            return None
        schema = StructType([*TURNSTILE.fields, StructField("day", DateType()),
                             StructField("batch", StringType())])
        passes = spark.read.schema(schema).parquet(self.landing).where(
            F.col("batch").isin(list(tags.values())))
        if since is not None:
            passes = passes.where(F.col("day") >= F.lit(since))
        return passes

    def current(self, spark: SparkSession) -> DataFrame:
        return read_current(spark, self.alerts, LONG_SHIFT_ALERTS)

    def change_log(self, spark: SparkSession) -> DataFrame:
        """Every alert that opened or closed, with the batch that changed it."""
        schema = StructType([*LONG_SHIFT_ALERTS.fields, StructField("change", StringType()),
                             StructField("batch_id", LongType())])
        done: dict[str, str] = {}
        for name in sorted(list_dirs(spark, self.changes)):
            if name.startswith("batch=b") and committed(spark, f"{self.changes}/{name}"):
                done.setdefault(name[:len("batch=b") + 12], f"{self.changes}/{name}")
        if not done:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*done.values())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_done(spark, self.alerts, batch_id):
            return
        if batch_version(batch_id) not in self._landed_tags(spark):
            # Passes land partitioned by day and attempt; the attempt counts once
            # its marker commits, and only the first committed attempt is read.
            tag = f"{batch_version(batch_id)}-{uuid.uuid4().hex[:8]}"
            (batch.select(*TURNSTILE.fieldNames())
             .withColumns({"day": F.to_date("dt"), "batch": F.lit(tag)})
             .write.mode("append").partitionBy("day", "batch").parquet(self.landing))
            # The marker also records the batch's latest pass, so the latest pass
            # of everything landed is a read of the markers, not of the passes.
            (batch.agg(F.max("dt").alias("max_dt")).select(F.lit(tag).alias("batch"), "max_dt")
             .coalesce(1).write.mode("errorifexists").parquet(f"{self.landed}/{tag}"))
        latest = self._latest(spark)
        if latest is None:
            alerts = spark.createDataFrame([], LONG_SHIFT_ALERTS)
        else:
            window_start = (latest - _dt.timedelta(days=self.rules.lookback_days)).date()
            recent = self._landed(spark, window_start).select(*TURNSTILE.fieldNames())
            intervals = sh.shift_intervals(recent, latest, self.rules)
            open_ = sh.open_shifts(intervals, {latest: latest})
            alerts = sh.open_long_shifts(open_, self.rollup, self.rules).drop(sh.RUN)
        before = self.current(spark)
        version = f"{batch_version(batch_id)}-{hashlib.sha1(str(latest).encode()).hexdigest()[:8]}"
        key = LONG_SHIFT_ALERTS.fieldNames()
        opened = alerts.exceptAll(before).withColumn("change", F.lit("opened"))
        closed = before.exceptAll(alerts).withColumn("change", F.lit("closed"))
        (opened.unionByName(closed).withColumn("batch_id", F.lit(batch_id))
         .write.mode("errorifexists")
         .parquet(f"{self.changes}/batch={batch_version(batch_id)}-{uuid.uuid4().hex[:8]}"))
        publish_full_refresh(alerts.select(*key), self.alerts, version=version)


def long_shift_alert_stream_job(spark: SparkSession, root: str, out_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    home = _home(spark, root, "long_shift_alerts", out_root)
    dims = load_validated_dictionaries(spark, root, ("dim_employee", "dim_department"))
    rollup = sh.employee_department_rollup(dims["dim_employee"], dims["dim_department"])
    sink = LongShiftAlertSink(home, rollup)
    writer = stream_log(spark, root, "turnstile", max_files_per_trigger).writeStream.foreachBatch(sink)
    run_to_end(writer, f"{home}/checkpoint")
    return sink.current(spark)


def long_shift_alert_changes_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The log of long-shift alerts opened and closed by each six hours of delivered passes."""
    home = _home(spark, root, "long_shift_alert_changes", out_root)
    sink = AlertChangeSink(home)
    run_to_end(stream_log(spark, root, "turnstile").writeStream.foreachBatch(sink), f"{home}/checkpoint")
    return sink.changes(spark)
