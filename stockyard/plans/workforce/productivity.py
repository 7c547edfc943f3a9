"""Work done against time spent inside, by department and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.lookup import lookup
from stockyard.plans.workforce.stays import timesheet


def department_productivity(turnstile: DataFrame, operations: DataFrame,
                            dim_employee: DataFrame) -> DataFrame:
    """Operations, seconds inside and employees of every department and day with any of them.

    Employees without a known department count for department 0, and so does work recorded
    without an employee. Both logs are summed up by employee and day first, so each employee
    is one row of their department and no distinct count is needed.
    """
    inside = timesheet(turnstile).select("employee_id", "day", "inside_seconds",
                                         F.lit(0).cast("long").alias("operations"))
    work = (operations.groupBy("employee_id", F.to_date("dt").alias("day"))
            .agg(F.count("*").alias("operations")).withColumn("inside_seconds", F.lit(0).cast("long")))
    days = (inside.unionByName(work).groupBy("employee_id", "day")
            .agg(F.sum("inside_seconds").alias("inside_seconds"), F.sum("operations").alias("operations")))
    return (lookup(days, dim_employee, "employee_id", "employee_id", {"department_id": "dept_id"})
            .groupBy("day", "dept_id")
            .agg(F.count_if(F.col("employee_id") != 0).alias("employees"),
                 F.sum("inside_seconds").alias("inside_seconds"), F.sum("operations").alias("operations"))
            .withColumn("ops_per_hour", F.when(F.col("inside_seconds") > 0,
                                               F.col("operations") * 3600 / F.col("inside_seconds"))))
