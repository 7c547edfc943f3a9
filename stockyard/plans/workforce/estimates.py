"""Approximate counts for dashboards over long histories.

Distinct counts use Theta sketches: each task keeps a sketch of bounded size
per group and sketches merge in the shuffle, so memory per group stays
constant however many rows a group has. A sketch of 2 ** 14 entries is exact
up to that many values and within about 2% beyond, so groups of every size
take the same path.

Operation-type shares are exact: the per-type counts are a partial
aggregation whose size is the number of operation types (a small, fixed
dictionary plus a few unknown codes), cheaper than any sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Binary logarithm of the number of entries of a sketch.
SKETCH_BITS = 14


def approx_distinct(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group; NULL group keys form their own group."""
    sketch = F.theta_sketch_agg(value, SKETCH_BITS)
    return df.groupBy(*groups).agg(F.theta_sketch_estimate(sketch).cast("double").alias(name))


def approx_daily_active_employees(turnstile: DataFrame) -> DataFrame:
    """Estimated distinct employees per office and calendar day."""
    days = turnstile.select("office_id", F.to_date("dt").alias("day"), "employee_id")
    return approx_distinct(days, ["office_id", "day"], "employee_id", "employees_est")


def approx_distinct_items_operated(operations: DataFrame) -> DataFrame:
    """Estimated distinct items (id > 0) operated on per calendar day."""
    days = operations.select(F.to_date("dt").alias("day"),
                             F.when(F.col("item_id") > 0, F.col("item_id")).alias("item"))
    return approx_distinct(days, ["day"], "item", "items_est")


def operation_heavy_hitters(operations: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Operation types whose share of all operations exceeds ``min_share``."""
    counts = operations.groupBy("prodtype_id").agg(F.count(F.lit(1)).alias("n"))
    # One row per operation type: the window over all of them is small.
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.withColumn("share_est", F.col("n") / total)
    return shares.where(F.col("share_est") > min_share).select(
        "prodtype_id", F.col("share_est").cast("double").alias("share_est"))
