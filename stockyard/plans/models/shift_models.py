"""Models over the shift history: long-shift risk, expected shift end and missing exits.

All three learn from the closed shifts of the whole turnstile history, as
length histograms in whole hours per employee and per department. A
histogram has one row for each length that occurs, so joining an open shift to
its employee's and department's histograms is little work however many shifts a
department has. Shifts whose exit was forgotten have no length and are not
learned from. Estimates are shrunk towards the department
and then the whole staff (empirical Bayes), so an employee with few past shifts gets a
sensible value. Lengths count ``prior_weight`` pseudo shifts of the wider group. Long shifts are
rare, so for the risk that number is measured: the less employees differ, the more it is.

The risk also looks at the operation log. Shifts with and without recorded work go on
differently, so an open shift is compared only with past ones that had reached its age in the
same state: work recorded by then, or none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.time import hour_diff, seconds_between, ts_literal
from stockyard.operators.asof import asof_join
from stockyard.plans.shifts import shifts as sh
from stockyard.session import materialize

# An open shift is identified by its employee and start time.
SHIFT_KEY = ["employee_id", "dt_smena_start"]
#: Weight of the wider group where single employees or departments do not differ.
MOST_PSEUDO_SHIFTS = 10_000.0


@dataclass(frozen=True)
class ModelRules:
    long_h: int = 15
    prior_weight: float = 5.0


def past_shifts(turnstile: DataFrame, as_of) -> DataFrame:
    """All shifts in the passes up to ``as_of``; ``complete`` ones ended by an exit for good."""
    rules = sh.DEFAULT_SHIFT_RULES
    now = ts_literal(as_of)
    over = hour_diff("last_pass_dt", now) > rules.gap_after_exit_h
    return sh.shift_history(turnstile.where(F.col("dt") <= now), rules).withColumns({
        "complete": F.col("ended_by_exit") & over, "length_h": F.col("length_seconds") / 3600.0})


def _departments(dim_employee: DataFrame) -> DataFrame:
    return dim_employee.select("employee_id",
                               F.coalesce("department_id", F.lit(0).cast("long")).alias("dept_id"))


def _with_first_work(shifts: DataFrame, operations: DataFrame | None) -> DataFrame:
    """Add ``work_h``: hours from a shift's start to its employee's next operation, if any."""
    if operations is None:
        return shifts.withColumn("work_h", F.lit(None).cast("double"))
    found = asof_join(shifts, operations.select("employee_id", "dt"), "employee_id",
                      "dt_smena_start", "dt", {"dt": "_work"}, direction="forward", strict=False,
                      bucket_seconds=sh.DAY)
    return found.withColumn("work_h", seconds_between("dt_smena_start", "_work") / 3600.0).drop("_work")


def length_histograms(history: DataFrame, dim_employee: DataFrame):
    """Per-employee, per-department and staff-wide counts of complete shifts by whole hour and
    the whole hour in which the first work was recorded (NULL: none during the shift)."""
    complete = (history.where("complete")
                .withColumn("h", F.floor("length_h").cast("int"))
                .withColumn("work", F.when(F.col("work_h") <= F.col("length_h"),
                                           F.floor("work_h").cast("int")))
                .join(_departments(dim_employee), "employee_id", "left")
                .withColumn("dept_id", F.coalesce("dept_id", F.lit(0).cast("long"))))
    emp = complete.groupBy("employee_id", "h", "work").agg(F.count(F.lit(1)).alias("n"))
    dept = complete.groupBy("dept_id", "h", "work").agg(F.count(F.lit(1)).alias("n"))
    staff = complete.groupBy("h", "work").agg(F.count(F.lit(1)).alias("n"))
    return emp, dept, staff


def _conditional(open_: DataFrame, hist: DataFrame, keys: list[str], long_h: int,
                 prefix: str, per: list[str] = SHIFT_KEY) -> DataFrame:
    """Per open shift: shifts that reached its age in the same state of work, how many of them
    reached ``long_h``, and their summed hours, from one histogram.

    Open shifts are identified by ``per``, employee and start; repeated ones count once.
    """
    shifts = open_.select(*{*per, "age_h", "worked", *keys}).distinct()
    joined = shifts.join(hist, keys)
    worked = F.coalesce(F.col("work") < F.col("age_h"), F.lit(False))
    at_least = (F.col("h") >= F.col("age_h")) & (worked == F.col("worked"))
    return (joined.groupBy(*per)
            .agg(F.sum(F.when(at_least, F.col("n")).otherwise(0)).alias(f"{prefix}_n"),
                 F.sum(F.when(at_least & (F.col("h") >= long_h), F.col("n")).otherwise(0))
                 .alias(f"{prefix}_long"),
                 F.sum(F.when(at_least, F.col("n") * (F.col("h") + 0.5)).otherwise(0))
                 .alias(f"{prefix}_hours")))


def pseudo_shifts(hist: DataFrame, key: str, long_h: int) -> float:
    """How many shifts of everyone count as much as the own ones of a ``key`` in its rate of
    long shifts, by the method of moments: few if the rates differ by more than chance."""
    groups = hist.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("h") >= long_h, F.col("n")).otherwise(0)).alias("k"))
    size, total, long_, squares, spread = groups.agg(
        F.count("*"), F.sum("n"), F.sum("k"), F.sum(F.col("n") * F.col("n")),
        F.sum(F.col("k") * F.col("k") / F.col("n"))).first()
    if size < 2 or not 0 < long_ < total:
        return MOST_PSEUDO_SHIFTS
    rate = long_ / total
    excess = (spread - total * rate ** 2) / (rate * (1 - rate)) - (size - 1)
    alike = excess / (total - squares / total - (size - 1)) if total > size else 0.0
    return min(max(1 / alike - 1, 1.0), MOST_PSEUDO_SHIFTS) if alike > 0 else MOST_PSEUDO_SHIFTS


def _shrunk(num: str, den: str, prior: Column, weight: float) -> Column:
    return ((F.coalesce(F.col(num), F.lit(0)) + F.lit(weight) * prior)
            / (F.coalesce(F.col(den), F.lit(0)) + F.lit(weight)))


def open_shift_estimates(turnstile: DataFrame, dim_employee: DataFrame, as_of,
                         rules: ModelRules = ModelRules(),
                         operations: DataFrame | None = None) -> DataFrame:
    """Every shift open at ``as_of`` with P(length >= long_h) and its expected end.

    Without ``operations``, shifts are compared whether work was recorded in them or not.
    """
    runs = sh.as_runs(as_of)
    latest = sh.latest_pass_times(turnstile, runs)
    if operations is not None:
        operations = operations.where(F.col("dt") <= ts_literal(runs[0]))
    history = materialize(_with_first_work(past_shifts(turnstile, runs[0]), operations), "shifts")
    open_ = sh.open_shifts(sh.shift_intervals(turnstile, runs), latest).drop(sh.RUN)
    open_ = (_with_first_work(open_, operations)
             .withColumn("worked", F.coalesce(F.col("work_h") < F.col("age_h"), F.lit(False)))
             .join(_departments(dim_employee), "employee_id", "left")
             .withColumn("dept_id", F.coalesce("dept_id", F.lit(0).cast("long"))))
    emp, dept, staff = length_histograms(history, dim_employee)
    # All staff share one histogram, so it is read once for each age, not for each shift.
    staff = staff.withColumn("_all", F.lit(1))
    est = (open_
           .join(_conditional(open_, emp, ["employee_id"], rules.long_h, "e"), SHIFT_KEY, "left")
           .join(_conditional(open_, dept, ["dept_id"], rules.long_h, "d"), SHIFT_KEY, "left")
           .join(_conditional(open_.withColumn("_all", F.lit(1)), staff, ["_all"], rules.long_h,
                              "s", per=["age_h", "worked"]), ["age_h", "worked"], "left"))
    w = rules.prior_weight
    p_staff = F.coalesce(F.try_divide("s_long", "s_n"), F.lit(0.0))
    p_dept = _shrunk("d_long", "d_n", p_staff, pseudo_shifts(dept, "dept_id", rules.long_h))
    p_emp = _shrunk("e_long", "e_n", p_dept, pseudo_shifts(emp, "employee_id", rules.long_h))
    age_plus = F.col("age_h").cast("double") + F.lit(0.5)
    m_staff = F.coalesce(F.try_divide("s_hours", "s_n"), age_plus)
    m_dept = _shrunk("d_hours", "d_n", m_staff, w)
    m_emp = F.greatest(_shrunk("e_hours", "e_n", m_dept, w), age_plus)
    return est.select(
        "employee_id", "office_id", "dt_smena_start", "age_h", "dept_id", "worked",
        F.when(F.col("age_h") >= rules.long_h, F.lit(1.0)).otherwise(p_emp).alias("p_long"),
        F.coalesce("e_n", F.lit(0)).cast("long").alias("employee_shifts"),
        m_emp.alias("expected_hours"),
        (F.col("dt_smena_start") + F.make_dt_interval(
            secs=F.round(m_emp * 3600).cast("decimal(18,6)"))).alias("expected_end"))


def long_shift_risk(turnstile: DataFrame, operations: DataFrame, dim_employee: DataFrame, as_of,
                    rules: ModelRules = ModelRules()) -> DataFrame:
    return open_shift_estimates(turnstile, dim_employee, as_of, rules, operations).select(
        "employee_id", "office_id", "dt_smena_start", "age_h", "dept_id", "worked",
        "employee_shifts", "p_long")


def shift_length_forecast(turnstile: DataFrame, dim_employee: DataFrame, as_of,
                          rules: ModelRules = ModelRules()) -> DataFrame:
    return open_shift_estimates(turnstile, dim_employee, as_of, rules).select(
        "employee_id", "office_id", "dt_smena_start", "age_h", "employee_shifts",
        "expected_hours", "expected_end")


def missing_exit_imputation(turnstile: DataFrame, as_of,
                            rules: ModelRules = ModelRules()) -> DataFrame:
    """Past shifts whose last pass is an entry (no exit), with an estimated exit time.

    The estimate is the employee's median complete-shift length, shrunk towards the
    staff median when the employee has few complete shifts, and never before the last
    recorded pass. An exit counts as forgotten once more clock hours have passed than a
    shift may stay open.
    """
    history = past_shifts(turnstile, as_of)
    complete = history.where("complete")
    per_emp = complete.groupBy("employee_id").agg(
        F.percentile_approx("length_h", 0.5, 1000).alias("emp_median"),
        F.count(F.lit(1)).alias("emp_shifts"))
    staff_median = complete.agg(F.percentile_approx("length_h", 0.5, 1000).alias("m")).first()["m"]
    staff_median = float(staff_median) if staff_median is not None else 0.0
    w = rules.prior_weight
    forgotten = hour_diff("last_pass_dt", ts_literal(as_of)) > sh.DEFAULT_SHIFT_RULES.max_open_h
    missing = (history.where(~F.col("ended_by_exit") & forgotten)
               .join(per_emp, "employee_id", "left"))
    typical = ((F.coalesce("emp_median", F.lit(staff_median)) * F.coalesce("emp_shifts", F.lit(0))
                + F.lit(w * staff_median)) / (F.coalesce("emp_shifts", F.lit(0)) + F.lit(w)))
    imputed_end = F.greatest(F.col("last_pass_dt"), F.col("dt_smena_start") + F.make_dt_interval(
        secs=F.round(typical * 3600).cast("decimal(18,6)")))
    return missing.select(
        "employee_id", "office_id", "dt_smena_start", "last_pass_dt",
        (seconds_between("dt_smena_start", "last_pass_dt") / 3600.0).alias("observed_hours"),
        typical.alias("typical_hours"), imputed_end.alias("imputed_end"),
        (seconds_between("dt_smena_start", imputed_end) / 3600.0).alias("imputed_hours"),
        F.coalesce("emp_shifts", F.lit(0)).cast("long").alias("employee_shifts"))
