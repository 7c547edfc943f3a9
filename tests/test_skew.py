"""Joins that split frequent keys equal the plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockyard.operators.skew import spread_join


@pytest.fixture(scope="module")
def sides(spark):
    # Key 0 holds most rows, 200 rows have no key, and keys above 40 have no partner.
    key = F.when(F.col("id") % 4 != 0, F.lit(0)).when(F.col("id") % 20 != 0, F.col("id") % 50)
    left = spark.range(4000).select(key.alias("key"), F.col("id").alias("row"))
    right = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "no key"), *((k, f"v{k}") for k in range(2, 40))],
        "key long, value string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_plain_join(sides, how):
    left, right = sides
    got = spread_join(left, right, "key", ["row"], how, least_rows=50)
    want = left.join(right, "key", how)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_hot_key_is_dealt_to_many_tasks(spark, sides):
    left, right = sides
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = spread_join(left, right, "key", ["row"], least_rows=50)
        sizes = (joined.where("key = 0").groupBy(F.spark_partition_id().alias("task"))
                 .count().collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 2000


def test_spread_join_on_two_columns(sides):
    left, right = (df.withColumn("half", F.col("key") % 2) for df in sides)
    got = spread_join(left, right, ["key", "half"], ["row"], "left", least_rows=50)
    want = left.join(right, ["key", "half"], "left")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_spread_join_of_empty_tables_and_other_kinds(sides):
    left, right = sides
    assert spread_join(left.where("false"), right, "key", ["row"]).count() == 0
    assert spread_join(left, right.where("false"), "key", ["row"], "left").count() == 4000
    with pytest.raises(ValueError):
        spread_join(left, right, "key", ["row"], "full")
