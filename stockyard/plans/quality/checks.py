"""Data-quality reports over the logs and dictionaries.

Each report is one pass of aggregations: references are counted per key
before they meet a dictionary, so the anti join that finds missing keys
works on distinct keys, not on log rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event logs checked for exact repeated rows, in report order.
EVENT_LOGS = ["order_log", "item_places", "item_states", "operations", "turnstile"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _refs(df: DataFrame, column: str, dictionary: str, skip_zero: bool = True) -> DataFrame:
    keep = F.col(column).isNotNull()
    if skip_zero:
        keep = keep & (F.col(column) != 0)
    return (df.where(keep).groupBy(F.col(column).alias("key"))
            .agg(F.count(F.lit(1)).alias("refs"))
            .select(F.lit(dictionary).alias("dictionary"), "key", "refs"))


def dimension_misses(item_places: DataFrame, operations: DataFrame, turnstile: DataFrame,
                     dim_place: DataFrame, dim_employee: DataFrame, dim_department: DataFrame,
                     dim_prodtype: DataFrame) -> DataFrame:
    """Referenced keys missing from their dictionary, with the number of referencing rows."""
    refs = _union([
        _refs(item_places, "mx", "dim_place"),
        _refs(operations, "employee_id", "dim_employee"),
        _refs(turnstile, "employee_id", "dim_employee"),
        _refs(operations, "prodtype_id", "dim_prodtype", skip_zero=False),
        _refs(dim_employee, "department_id", "dim_department"),
        _refs(dim_department, "parent_department_id", "dim_department"),
    ]).groupBy("dictionary", "key").agg(F.sum("refs").alias("refs"))
    keys = _union([
        dim_place.select(F.lit("dim_place").alias("dictionary"), F.col("mx").alias("key")),
        dim_employee.select(F.lit("dim_employee").alias("dictionary"),
                            F.col("employee_id").alias("key")),
        dim_department.select(F.lit("dim_department").alias("dictionary"),
                              F.col("department_id").alias("key")),
        dim_prodtype.select(F.lit("dim_prodtype").alias("dictionary"),
                            F.col("prodtype_id").alias("key")),
    ])
    return refs.join(keys, ["dictionary", "key"], "left_anti").select(
        "dictionary", "key", F.col("refs").cast("long").alias("refs"))


def duplicate_row_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct full rows (NULLs equal) and repeated rows per log."""
    parts = []
    for name, df in logs.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return _union(parts)


# Clean state codes: one to eight upper-case ASCII letters.
CLEAN_STATE_CODE = r"^[A-Z]{1,8}$"
NON_ASCII = r"[^\x00-\x7F]"
EDGE_WHITESPACE = r"^\s+|\s+$"


def state_code_kind(code: F.Column) -> F.Column:
    """Why a raw state code is not clean (NULL when it is clean)."""
    stripped = F.regexp_replace(code, EDGE_WHITESPACE, "")
    return (F.when(code.isNull(), "null")
            .when(code.rlike(NON_ASCII), "non_ascii")
            .when(F.char_length(code) > 8, "long")
            .when(stripped != code, "whitespace")
            .when(F.upper(code) != code, "case")
            .when(~code.rlike(CLEAN_STATE_CODE), "other"))


def normalized_state_code(code: F.Column) -> F.Column:
    """Trimmed, upper-case form of a raw state code."""
    return F.upper(F.regexp_replace(code, EDGE_WHITESPACE, ""))


def state_code_anomalies(item_states: DataFrame) -> DataFrame:
    """Distinct raw state codes that are not clean, classified, with their row counts."""
    counts = item_states.groupBy("state_id").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.select("state_id", state_code_kind(F.col("state_id")).alias("kind"),
                          normalized_state_code(F.col("state_id")).alias("normalized"), "rows")
            .where(F.col("kind").isNotNull()))
