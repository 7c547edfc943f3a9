"""Work-operation analyses: who did what, when, and how much.

All are aggregations (partial aggregation before the shuffle). The
operation-type dictionary is fixed-size and broadcast; per-group rankings use
the salted top-k so the automated account, which holds a large share of all
operations, never makes one task sort a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.lookup import lookup
from stockyard.functions.time import (lookback, minus_months, parse_ts, seconds_between,
                                      truncate_to, ts_literal)
from stockyard.operators.latest import arg_max
from stockyard.operators.topk import top_k

DEFAULT_AS_OF = "2026-11-25 14:18:00"


def with_group(operations: DataFrame, dim_prodtype: DataFrame) -> DataFrame:
    """Add ``ProdTypePart_id`` (0 when the type is missing from the dictionary).

    A dictionary loaded with :func:`stockyard.sources.dictionaries.load_dictionary`
    carries a broadcast mark when its checked size allows it.
    """
    return lookup(operations, dim_prodtype, "prodtype_id", "prodtype_id",
                  {"ProdTypePart_id": "ProdTypePart_id"}, default=0)


def _known_employee() -> F.Column:
    return F.col("employee_id").isNotNull() & (F.col("employee_id") != 0)


def employee_last_operation(operations: DataFrame) -> DataFrame:
    """Latest operation per employee (ties: greatest type, then greatest item)."""
    agg = (operations.where(F.col("employee_id").isNotNull())
           .groupBy("employee_id")
           .agg(arg_max(["prodtype_id", "item_id"], ["dt"]).alias("_l"),
                F.count(F.lit(1)).alias("operations")))
    return agg.select("employee_id", F.col("_l.dt").alias("last_dt"),
                      F.col("_l.prodtype_id").alias("prodtype_id"),
                      F.col("_l.item_id").alias("item_id"), "operations")


def top_employees_by_operations(operations: DataFrame, dim_prodtype: DataFrame,
                                as_of=DEFAULT_AS_OF, days: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` employees with most operations per operation group over the last ``days``."""
    recent = operations.where(lookback("dt", as_of, days) & _known_employee())
    counts = (with_group(recent.select("employee_id", "prodtype_id"), dim_prodtype)
              .groupBy("ProdTypePart_id", "employee_id")
              .agg(F.count(F.lit(1)).alias("qty_opers")))
    ranked = top_k(counts, "ProdTypePart_id",
                   [F.col("qty_opers").desc(), F.col("employee_id").asc()], k, rank_col="rank")
    return ranked.select("ProdTypePart_id", F.col("rank").cast("int").alias("rank"),
                         "employee_id", "qty_opers")


def operation_type_mix(operations: DataFrame, dim_prodtype: DataFrame) -> DataFrame:
    """Daily operations, distinct employees and distinct items per operation group."""
    ops = with_group(operations.select("item_id", "employee_id", "prodtype_id", "dt"),
                     dim_prodtype)
    return (ops.groupBy(F.to_date("dt").alias("day"), "ProdTypePart_id")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.count_distinct("employee_id").alias("employees"),
                 F.count_distinct(F.when(F.col("item_id") > 0, F.col("item_id"))).alias("items")))


def items_handled_per_employee_day(operations: DataFrame) -> DataFrame:
    """Operations and distinct items per known employee and day."""
    return (operations.where(_known_employee())
            .groupBy("employee_id", F.to_date("dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.count_distinct(F.when(F.col("item_id") > 0, F.col("item_id"))).alias("items")))


def late_arrivals(logs: dict[str, DataFrame], late_seconds: int = 3600) -> DataFrame:
    """Rows, late rows and the largest delay per log and event day.

    ``logs`` maps a table name to a DataFrame with ``dt`` and ``load_dt``.
    """
    parts = [df.select(F.lit(name).alias("table_name"), "dt", "load_dt")
             for name, df in logs.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    delay = seconds_between("dt", "load_dt")
    return (rows.groupBy("table_name", F.to_date("dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay > late_seconds, 1)).alias("late_rows"),
                 F.max(delay).alias("max_delay_seconds")))


def operation_type_sequence(operations: DataFrame) -> DataFrame:
    """Operation types applied to each item, in time order (ties: smaller type first).

    The per-item list is built by ``collect_list``, which Spark combines
    partially before the shuffle; its length is the item's operation count.
    """
    agg = (operations.where(F.col("item_id") > 0)
           .groupBy("item_id")
           .agg(F.sort_array(F.collect_list(F.struct("dt", "prodtype_id"))).alias("_seq"),
                F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")))
    return agg.select("item_id", F.transform("_seq", lambda s: s.getField("prodtype_id"))
                      .alias("prodtypes"), "first_dt", "last_dt")


def hourly_volume(operations: DataFrame, dim_prodtype: DataFrame) -> DataFrame:
    """Operations per operation group and clock hour (input of the volume forecast)."""
    ops = with_group(operations.select("prodtype_id", "dt"), dim_prodtype)
    return (ops.groupBy("ProdTypePart_id", truncate_to("dt", "HOUR").alias("hour"))
            .agg(F.count(F.lit(1)).alias("operations")))


def operations_month_to_date(operations: DataFrame, dim_prodtype: DataFrame, as_of) -> DataFrame:
    """Operations per group from the first of ``as_of``'s month to ``as_of``, against the same
    stretch of the month before, which ends with that month at the latest."""
    begin = ts_literal(parse_ts(as_of).replace(day=1, hour=0, minute=0, second=0, microsecond=0))
    end = ts_literal(as_of)
    this, before = (F.col("dt").between(a, b) for a, b in
                    ((begin, end), (minus_months(begin, 1), minus_months(end, 1))))
    by_type = (operations.where(this | before).groupBy("prodtype_id")
               .agg(F.count_if(this).alias("qty_opers"), F.count_if(before).alias("prev_qty_opers")))
    return (with_group(by_type, dim_prodtype).groupBy("ProdTypePart_id")
            .agg(F.sum("qty_opers").alias("qty_opers"), F.sum("prev_qty_opers").alias("prev_qty_opers"))
            .withColumn("growth", F.try_divide("qty_opers", "prev_qty_opers") - 1))
