"""Order-log history: de-duplication, current rows, dwell times, late rows, groups.

Repeated rows of the order log are exact copies sharing a ``log_id``, so
de-duplication is an aggregation on ``log_id`` (combined before the
shuffle). Row-to-row steps within a position use the bucketed operators of
:mod:`stockyard.operators.ordered`, so a position with a very long history is
not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import epoch_seconds, seconds_between
from stockyard.operators.graph import connected_components
from stockyard.operators.latest import arg_max, arg_min
from stockyard.operators.ordered import max_before, next_in_order

ORDER_COLUMNS = ["log_id", "position_id", "item_id", "status_id", "dt", "delivery_dt",
                 "is_marketplace"]
DAY = 86_400
# Width of the log-id ranges that split a position's history for running steps.
LOG_ID_BUCKET = 1 << 20


def order_log_dedup(order_log: DataFrame) -> DataFrame:
    """One row per ``log_id`` (rows sharing a ``log_id`` are identical copies)."""
    return order_log.dropDuplicates(["log_id"]).select(*ORDER_COLUMNS)


def position_current_row(order_log: DataFrame) -> DataFrame:
    """The whole row with the greatest ``log_id`` of every position (any marketplace flag)."""
    rest = [c for c in ORDER_COLUMNS if c not in ("position_id", "log_id")]
    best = order_log.groupBy("position_id").agg(arg_max(rest, ["log_id"]).alias("_r"))
    return best.select(F.col("_r.log_id").alias("log_id"), "position_id",
                       *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*ORDER_COLUMNS)


def status_dwell_times(order_log: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Time each position spent in each status before its next change (by ``dt``, ``log_id``)."""
    rows = order_log_dedup(order_log).select("log_id", "position_id", "status_id", "dt")
    bucket = F.floor(epoch_seconds("dt") / F.lit(bucket_seconds)).cast("long")
    nxt = next_in_order(rows, ["position_id"], ["dt", "log_id"], bucket, {"dt": "next_dt"})
    return nxt.select("log_id", "position_id", "status_id", "dt", "next_dt",
                      seconds_between("dt", "next_dt").alias("dwell_seconds"))


def late_order_rows(order_log: DataFrame, bucket_width: int = LOG_ID_BUCKET) -> DataFrame:
    """Rows older than some change of the same position loaded before them."""
    rows = order_log_dedup(order_log).select("log_id", "position_id", "dt")
    bucket = F.floor(F.col("log_id") / F.lit(bucket_width)).cast("long")
    prior = max_before(rows, ["position_id"], "log_id", "dt", bucket, "prior_max_dt")
    return (prior.where(F.col("dt") < F.col("prior_max_dt"))
            .select("log_id", "position_id", "dt", "prior_max_dt",
                    seconds_between("dt", "prior_max_dt").alias("lag_seconds")))


def delivery_date_changes(order_log: DataFrame) -> DataFrame:
    """Positions with two or more planned delivery dates: first, last and how many."""
    agg = (order_log.where(F.col("delivery_dt").isNotNull())
           .groupBy("position_id")
           .agg(arg_min(["delivery_dt"], ["log_id"]).alias("_f"),
                arg_max(["delivery_dt"], ["log_id"]).alias("_l"),
                F.count_distinct("delivery_dt").alias("dates")))
    return (agg.where(F.col("dates") >= 2)
            .select("position_id", F.col("_f.delivery_dt").alias("first_delivery_dt"),
                    F.col("_l.delivery_dt").alias("last_delivery_dt"), "dates"))


def shared_item_groups(order_log: DataFrame) -> DataFrame:
    """Positions linked directly or through chains by sharing physical items.

    Each position is linked to the smallest position of every item it had, so ids
    of any size are vertices as they are and one busy item adds no pairs. A
    position that shares no item is a group of its own.
    """
    links = (order_log.where(F.col("item_id") > 0)
             .select("position_id", "item_id").distinct())
    first = links.groupBy("item_id").agg(F.min("position_id").alias("dst"))
    edges = (links.join(first, "item_id").where(F.col("position_id") != F.col("dst"))
             .select(F.col("position_id").alias("src"), "dst"))
    linked = connected_components(edges).withColumnRenamed("vertex", "position_id")
    positions = (links.select("position_id").distinct()
                 .join(linked, "position_id", "left")
                 .withColumn("component", F.coalesce("component", "position_id")))
    groups = positions.groupBy("component").agg(F.min("position_id").alias("group_id"),
                                                 F.count(F.lit(1)).alias("group_positions"))
    return positions.join(groups, "component").select("position_id", "group_id",
                                                      "group_positions")
