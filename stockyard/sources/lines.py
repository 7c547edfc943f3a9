"""Typed loads of raw text lines, with a quarantine for lines that cannot be typed.

``log_lines`` delivers the rows of several logs as comma-separated text. Every line is
judged as it was delivered; accepted lines are published as typed tables, rejected ones
unchanged with the first reason that applies:

* ``log``: the line names no known log;
* ``fields``: there is no line, or it has too few or too many fields;
* ``type``: a field that is filled does not fit its column;
* ``missing``: a required field is empty;
* ``range``: an id is negative, or a flag is neither 0 nor 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, TimestampNTZType

from stockyard.session import table_root
from stockyard.sinks.refresh import publish_full_refresh
from stockyard.sources.schemas import INPUTS
from stockyard.sources.tables import table_path

LOGS = ("order_log", "operations", "turnstile")
#: Fields that may be empty, and numbers that are neither an id from 0 on nor a flag.
OPTIONAL = {"order_log": {"item_id", "delivery_dt"},
            "operations": {"employee_id", "load_dt"},
            "turnstile": {"office_id", "load_dt"}}
FLAGS, ANY_NUMBER = {"is_marketplace", "is_in"}, {"office_id"}

#: The same judgement for DuckDB. One letter a column: i and o are required and optional
#: ids, n any number, b a flag, d a date, t and l required and optional times.
QUARANTINE_SQL = """
WITH kinds(log_name, kinds) AS (
  VALUES ('order_log', 'iioitdb'), ('operations', 'ioitl'), ('turnstile', 'intbl')),
parts AS (
  SELECT l.*, kinds, string_split(line, ',') AS f FROM log_lines l LEFT JOIN kinds USING (log_name)),
fields AS (
  SELECT line_id, substr(kinds, i::INT, 1) AS kind, trim(f[i], ' ') AS v
  FROM parts, range(1, 8) r(i) WHERE len(f) = length(kinds) AND i <= len(f)),
faults AS (
  SELECT line_id, min(CASE
    WHEN v <> '' AND kind IN ('i', 'o', 'n', 'b')
      AND NOT (regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) THEN 1
    WHEN v <> '' AND kind = 'd' AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(v AS DATE) IS NOT NULL) THEN 1
    WHEN v <> '' AND kind IN ('t', 'l') AND NOT (
      regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
      AND try_cast(left(v, 19) AS TIMESTAMP) IS NOT NULL) THEN 1
    WHEN v = '' AND kind IN ('i', 't', 'b') THEN 2
    WHEN kind IN ('i', 'o') AND try_cast(v AS BIGINT) < 0 THEN 3
    WHEN kind = 'b' AND try_cast(v AS BIGINT) NOT IN (0, 1) THEN 3 END) AS fault
  FROM fields GROUP BY line_id)
SELECT * FROM (
  SELECT line_id, log_name, line, CASE
    WHEN kinds IS NULL THEN 'log'
    WHEN line IS NULL OR len(f) <> length(kinds) THEN 'fields'
    ELSE ['type', 'missing', 'range'][fault] END AS reason
  FROM parts LEFT JOIN faults USING (line_id))
WHERE reason IS NOT NULL
"""


def _typed(field: StructField, text: Column) -> Column:
    """The value of a field's text; NULL if it does not fit. Times are cut to seconds."""
    day = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(field.dataType, DateType):
        return F.when(text.rlike(rf"\A{day}\z"), text.try_cast("date"))
    if isinstance(field.dataType, TimestampNTZType):
        return F.when(text.rlike(rf"\A{day} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?\z"),
                      F.substring(text, 1, 19).try_cast("timestamp_ntz"))
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def _fields(name: str) -> list[tuple[StructField, Column, Column]]:
    """Column, trimmed text and typed value of every field of log ``name``."""
    texts = [F.trim(F.get("fields", F.lit(i))) for i in range(len(INPUTS[name]))]
    return [(f, t, _typed(f, t)) for f, t in zip(INPUTS[name].fields, texts)]


def _out_of_range(field: StructField, value: Column) -> Column:
    if field.name in FLAGS:
        return ~value.isin(0, 1)
    if field.name.endswith("_id") and field.name not in ANY_NUMBER:
        return value < 0
    return F.lit(False)


def _fault(name: str) -> Column:
    """The first reason against a line of log ``name``; NULL for a good one."""
    fields = _fields(name)
    some = lambda tests: reduce(Column.__or__, [F.coalesce(t, F.lit(False)) for t in tests])
    return (F.when(F.col("fields").isNull() | (F.size("fields") != len(fields)), "fields")
            .when(some((t != "") & v.isNull() for _, t, v in fields), "type")
            .when(some(t == "" for f, t, _ in fields if f.name not in OPTIONAL[name]), "missing")
            .when(some(_out_of_range(f, v) for f, _, v in fields), "range"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (line_id, log_name, line) with their ``fields`` and ``reason`` (NULL: accepted)."""
    reason = F.lit("log")
    for name in LOGS:
        reason = F.when(F.col("log_name") == name, _fault(name)).otherwise(reason)
    return (lines.select("line_id", "log_name", "line", F.split("line", ",").alias("fields"))
            .withColumn("reason", reason))


def typed_lines(judged: DataFrame, name: str) -> DataFrame:
    """The accepted lines of log ``name`` in its declared schema; empty fields are NULL."""
    return judged.where((F.col("log_name") == name) & F.col("reason").isNull()).select(
        *[value.cast(f.dataType).alias(f.name) for f, _, value in _fields(name)])


def typed_load_quarantine_job(spark: SparkSession, root: str,
                              out_root: str | None = None) -> DataFrame:
    """Publish the typed tables and the quarantine of ``log_lines``; return the quarantine."""
    target = out_root or table_root(spark, "lines")
    judged = judge_lines(spark.read.parquet(table_path(root, "log_lines")))
    for name in LOGS:
        publish_full_refresh(typed_lines(judged, name), f"{target}/{name}")
    rejected = judged.where("reason IS NOT NULL").select("line_id", "log_name", "line", "reason")
    return spark.read.schema(rejected.schema).parquet(
        publish_full_refresh(rejected, f"{target}/quarantine"))
