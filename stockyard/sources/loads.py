"""Typed loads of the raw logs, with a quarantine for rows that cannot be loaded.

Each load reads the raw files with the declared schema, decides per row a
rejection reason (NULL when the row is fine), and writes both outcomes in
one pass: a single Parquet write partitioned by ``load_status`` puts loaded
rows under ``load_status=loaded`` and rejected rows, with their raw values and
reason, under ``load_status=rejected``. The write is committed as a new
version of the load table (see :mod:`stockyard.sinks.refresh`), so a failed
run leaves the previous load readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockyard.functions.time import truncate_to
from stockyard.session import table_root
from stockyard.sinks.files import exists
from stockyard.sinks.refresh import publish_full_refresh
from stockyard.sources.schemas import INPUTS
from stockyard.sources.tables import read_table

STATUS = "load_status"
REASON = "reject_reason"


@dataclass(frozen=True)
class LoadRules:
    """What makes a row unloadable, and how accepted rows are normalised."""

    required: tuple[str, ...]
    ids: tuple[str, ...]
    flags: tuple[str, ...] = ()
    unset_to_zero: tuple[str, ...] = ()
    times: tuple[str, ...] = ("dt",)


RULES: dict[str, LoadRules] = {
    "order_log": LoadRules(required=("log_id", "position_id", "status_id", "dt"),
                           ids=("log_id", "position_id", "item_id", "status_id"),
                           flags=("is_marketplace",), unset_to_zero=("item_id",)),
    "operations": LoadRules(required=("item_id", "prodtype_id", "dt"),
                            ids=("item_id", "employee_id", "prodtype_id"),
                            unset_to_zero=("employee_id",), times=("dt", "load_dt")),
    "turnstile": LoadRules(required=("employee_id", "dt"), ids=("employee_id",),
                           flags=("is_in",), unset_to_zero=("office_id",),
                           times=("dt", "load_dt")),
}


def reject_reason(rules: LoadRules) -> Column:
    """The first rule a row breaks, as text; NULL for a loadable row."""
    reason = F.lit(None).cast("string")
    checks: list[tuple[Column, str]] = []
    checks += [(F.col(c).isNull(), f"{c} is null") for c in rules.required]
    checks += [(F.col(c) < 0, f"{c} is negative") for c in rules.ids]
    checks += [(~F.col(c).isin(0, 1) | F.col(c).isNull(), f"{c} is not 0 or 1") for c in rules.flags]
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def typed_rows(raw: DataFrame, rules: LoadRules) -> DataFrame:
    """Raw rows with ``load_status`` and ``reject_reason``; loaded rows normalised."""
    columns = raw.columns
    x = raw.withColumn(REASON, reject_reason(rules))
    ok = F.col(REASON).isNull()
    fixes = {c: F.when(ok, F.coalesce(F.col(c), F.lit(0).cast("long"))).otherwise(F.col(c))
             for c in rules.unset_to_zero}
    fixes.update({t: F.when(ok, truncate_to(t, "SECOND")).otherwise(F.col(t))
                  for t in rules.times})
    x = x.withColumns(fixes)
    return x.select(*columns, REASON,
                    F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias(STATUS))


def typed_load(spark: SparkSession, root: str, name: str, out_root: str | None = None) -> str:
    """Load table ``name`` from ``root``; returns the committed version folder."""
    rows = typed_rows(read_table(spark, root, name), RULES[name])
    target = out_root or table_root(spark, f"typed/{name}")
    # Every task writes its own rows of both outcomes; no shuffle is needed.
    return publish_full_refresh(rows, target, partition_by=[STATUS])


def loaded(spark: SparkSession, version: str, name: str) -> DataFrame:
    """The loaded rows of a committed load version, in the declared schema."""
    return (spark.read.schema(INPUTS[name]).parquet(f"{version}/{STATUS}=loaded")
            .select(*INPUTS[name].fieldNames()))


def quarantined(spark: SparkSession, version: str, name: str) -> DataFrame:
    """The rejected rows of a committed load version, raw values and reason."""
    schema = StructType([*INPUTS[name].fields, StructField(REASON, StringType(), True)])
    return spark.read.schema(schema).parquet(f"{version}/{STATUS}=rejected")


def typed_load_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load ``name`` and return its loaded rows as written."""
    version = typed_load(spark, root, name)
    if not exists(spark, f"{version}/{STATUS}=loaded"):
        return spark.createDataFrame([], INPUTS[name])
    return loaded(spark, version, name)


def order_log_typed_load_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_load_job(spark, root, "order_log")


def operations_typed_load_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_load_job(spark, root, "operations")


def turnstile_typed_load_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_load_job(spark, root, "turnstile")
