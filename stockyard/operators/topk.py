"""Top-k rows per key, safe when one key holds a large share of the rows.

A plain ``row_number() over (partition by key ...)`` sorts each key in one
task. Here rows are first spread over ``salt_buckets`` sub-groups per key,
each sub-group keeps its own top k, and the final ranking runs over at most
``k * salt_buckets`` rows per key. The ordering must be total (end it with a
unique column) for the result to be deterministic.

The salt only decides which sub-group a row is ranked in first; any split
gives the same final rows, so a recomputed task that salts its rows
differently after an executor loss cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k(df: DataFrame, by: Sequence[str] | str, order: Sequence[Column], k: int,
          rank_col: str = "rank", salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within each ``by`` group by ``order``; adds ``rank_col``."""
    by = [by] if isinstance(by, str) else list(by)
    salt = "__topk_salt"
    # Round-robin over each input partition's rows: copies of one row and
    # rows of one hot key are spread evenly.
    spread = df.withColumn(salt, F.pmod(F.monotonically_increasing_id(), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*by, salt).orderBy(*order)
    local = spread.withColumn("__topk_r", F.row_number().over(w1)).where(F.col("__topk_r") <= k)
    w2 = Window.partitionBy(*by).orderBy(*order)
    return (local.drop(salt, "__topk_r")
            .withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))
