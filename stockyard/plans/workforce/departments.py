"""The department tree: ancestors at any depth and head counts rolled up the tree.

The tree is walked with :func:`stockyard.operators.graph.ancestor_closure`,
one join per level, stopping at roots, missing parents and loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.graph import ancestor_closure


def department_ancestry(dim_department: DataFrame) -> DataFrame:
    """``department_id, ancestor_id, depth`` (depth 1 is the parent)."""
    closure = ancestor_closure(dim_department, "department_id", "parent_department_id", 0)
    return closure.select(F.col("node").alias("department_id"),
                          F.col("ancestor").alias("ancestor_id"), "depth")


def department_headcount_rollup(dim_employee: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Employees per department, directly and including every department below it."""
    direct = (dim_employee.where(F.col("department_id").isNotNull())
              .groupBy("department_id").agg(F.count(F.lit(1)).alias("n")))
    depts = dim_department.select("department_id")
    direct_all = (depts.join(direct, "department_id", "left")
                  .select("department_id", F.coalesce("n", F.lit(0).cast("long")).alias("direct")))
    below = (department_ancestry(dim_department)
             .join(direct_all, "department_id")
             .groupBy(F.col("ancestor_id").alias("department_id"))
             .agg(F.sum("direct").alias("below")))
    return (direct_all.join(below, "department_id", "left")
            .select("department_id", "direct",
                    (F.col("direct") + F.coalesce("below", F.lit(0))).cast("long").alias("total")))
