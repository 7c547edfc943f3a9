"""Incremental upkeep of the order-position state table.

The position snapshot is made of maxima, so the state of old and new log rows together is the
maximum of both states. The table has two parts, both with one row per position: the main part
and the recent part, which holds the positions changed since the main part was written. A merge
brings new rows into the recent part, so it costs about as much as the recent changes and not as
the whole table. Once the recent part has grown to a share of the main one, it is merged into it.

Increments may come in any split and order, and merging one twice changes nothing. A failed
merge leaves the table as it was. Merges into one table must follow each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.plans.orders.stages import (DEFAULT_RULES, StageRules, snapshot_from_parts,
                                           snapshot_parts)
from stockyard.sinks.refresh import current_version, publish_full_refresh

#: The recent part joins the main one when it has this share of its rows.
RECENT_SHARE = 0.25


def partial_state(order_log: DataFrame, rules: StageRules = DEFAULT_RULES) -> DataFrame:
    """The snapshot's maxima for every marketplace position in ``order_log``."""
    return (order_log.where(F.col("is_marketplace") == 1).groupBy("position_id")
            .agg(*[c.alias(name) for name, c in snapshot_parts(rules).items()]))


def _parts(spark: SparkSession, table: str) -> list[DataFrame]:
    """The main part, and the recent part unless the main part already contains it."""
    main, recent = current_version(spark, table), current_version(spark, f"{table}/recent")
    # Names of versions sort by the time of writing.
    live = [main, recent if recent and os.path.basename(recent) > os.path.basename(main) else None]
    return [spark.read.parquet(path) for path in live if path]


def _latest(states: list[DataFrame]) -> DataFrame:
    """One row per position with the maxima of all ``states``."""
    both = states[0]
    for state in states[1:]:
        both = both.unionByName(state)
    return both.groupBy("position_id").agg(
        *[F.max(c).alias(c) for c in both.columns if c != "position_id"])


def merge_increment(spark: SparkSession, table: str, rows: DataFrame,
                    rules: StageRules = DEFAULT_RULES) -> str:
    """Merge order-log ``rows`` into the state table at ``table``; returns the version written."""
    new = partial_state(rows, rules)
    parts = _parts(spark, table)
    if not parts:
        return publish_full_refresh(new, table, sort_by=["position_id"])
    main, recent = parts[0], parts[1:]
    version = publish_full_refresh(_latest([*recent, new]), f"{table}/recent")
    changed = spark.read.parquet(version)
    if changed.count() > RECENT_SHARE * main.count():
        version = publish_full_refresh(_latest([main, changed]), table, sort_by=["position_id"])
    return version


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """The stored state, one row per position, in the columns of the position snapshot."""
    parts = _parts(spark, table)
    if not parts:
        raise FileNotFoundError(f"no committed version under {table}")
    return snapshot_from_parts(_latest(parts) if len(parts) > 1 else parts[0])
