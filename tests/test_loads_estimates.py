"""Typed loads with quarantine, dictionary checks, and approximate counts within tolerance."""

import pytest

from conftest import assert_same_rows, duck
from stockyard.plans.orders import jobs as order_jobs
from stockyard.plans.workforce import jobs as workforce_jobs
from stockyard.sources import dictionaries, loads

LOAD_SQL = {
    "order_log": """
        SELECT log_id, position_id, coalesce(item_id, 0) item_id, status_id,
               date_trunc('second', dt) dt, delivery_dt, is_marketplace
        FROM order_log
        WHERE log_id IS NOT NULL AND position_id IS NOT NULL AND status_id IS NOT NULL
          AND dt IS NOT NULL AND log_id >= 0 AND position_id >= 0 AND status_id >= 0
          AND coalesce(item_id, 0) >= 0 AND is_marketplace IN (0, 1)""",
    "operations": """
        SELECT item_id, coalesce(employee_id, 0) employee_id, prodtype_id,
               date_trunc('second', dt) dt, date_trunc('second', load_dt) load_dt
        FROM operations
        WHERE item_id IS NOT NULL AND prodtype_id IS NOT NULL AND dt IS NOT NULL
          AND item_id >= 0 AND prodtype_id >= 0 AND coalesce(employee_id, 0) >= 0""",
    "turnstile": """
        SELECT employee_id, coalesce(office_id, 0) office_id, date_trunc('second', dt) dt, is_in,
               date_trunc('second', load_dt) load_dt
        FROM turnstile
        WHERE employee_id IS NOT NULL AND dt IS NOT NULL AND employee_id >= 0
          AND is_in IN (0, 1)""",
}


@pytest.mark.parametrize("name", sorted(LOAD_SQL))
def test_typed_load_keeps_loadable_rows(spark, odd, name):
    assert_same_rows(loads.typed_load_job(spark, odd, name), duck(odd), LOAD_SQL[name])


def test_typed_load_quarantines_with_reason(spark):
    # Made-up rows for the test: one good row and one row per rejection rule.
    rows = [(1, 10, None, 4, "2026-11-01 10:00:00", None, 1),
            (None, 10, 5, 4, "2026-11-01 10:00:00", None, 1),
            (2, 10, -5, 4, "2026-11-01 10:00:00", None, 1),
            (3, 10, 5, 4, "2026-11-01 10:00:00", None, 7)]
    raw = spark.createDataFrame(rows, "log_id long, position_id long, item_id long, "
                                      "status_id long, dt string, delivery_dt date, "
                                      "is_marketplace int").withColumn("dt", __import__(
                                          "pyspark.sql.functions").sql.functions.col("dt")
                                                                      .cast("timestamp_ntz"))
    out = loads.typed_rows(raw, loads.RULES["order_log"]).orderBy("reject_reason").collect()
    reasons = sorted((r["load_status"], r["reject_reason"]) for r in out)
    assert reasons == [("loaded", None), ("rejected", "is_marketplace is not 0 or 1"),
                       ("rejected", "item_id is negative"), ("rejected", "log_id is null")]
    good = [r for r in out if r["load_status"] == "loaded"][0]
    assert good["item_id"] == 0


def test_dictionary_check_stops_on_repeated_key(spark):
    dup = spark.createDataFrame([(1, 1101), (1, 1102)], "mx long, mx_type_id long")
    with pytest.raises(dictionaries.InvalidDictionaryError):
        dictionaries.check_dictionary(dup, "dim_place")


def test_dictionary_summary(spark, odd):
    sql = " UNION ALL ".join(
        f"SELECT '{t}' dictionary, count(*) \"rows\", count(DISTINCT {k}) distinct_keys, "
        f"(count({k}) = count(*) AND count(DISTINCT {k}) = count(*)) valid FROM {t}"
        for t, k in [("dim_place", "mx"), ("dim_employee", "employee_id"),
                     ("dim_department", "department_id"), ("dim_prodtype", "prodtype_id")])
    assert_same_rows(dictionaries.dictionary_load_validated_job(spark, odd), duck(odd), sql)


def _relative_ok(est, exact, tol=0.05):
    return abs(est - exact) <= tol * exact if exact else est == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_daily_active_employees(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r[2] for r in
           workforce_jobs.approx_daily_active_employees_job(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(root).execute(
        "SELECT office_id, dt::DATE, count(DISTINCT employee_id) FROM turnstile "
        "GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    assert all(_relative_ok(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_distinct_items_operated(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in
           workforce_jobs.approx_distinct_items_operated_job(spark, root).collect()}
    exact = {r[0]: r[1] for r in duck(root).execute(
        "SELECT dt::DATE, count(DISTINCT item_id) FILTER (WHERE item_id > 0) FROM operations "
        "GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    assert all(_relative_ok(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_operation_heavy_hitters(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in
           workforce_jobs.approx_operation_heavy_hitters_job(spark, root).collect()}
    share = {r[0]: r[1] for r in duck(root).execute(
        "SELECT prodtype_id, count(*) / (SELECT count(*) FROM operations) FROM operations "
        "GROUP BY 1").fetchall()}
    assert {k for k, s in share.items() if s > 0.06} <= got.keys()
    assert not {k for k, s in share.items() if s < 0.04} & got.keys()
    assert all(abs(got[k] - share[k]) <= 0.01 for k in got)


def test_audit_sample_is_reproducible_and_proportional(spark, small):
    report = order_jobs.order_stage_report_compute(spark, small)
    a = order_jobs.sample_report_for_audit_job(spark, small, fraction=0.3, seed=5)
    b = order_jobs.sample_report_for_audit_job(spark, small, fraction=0.3, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.join(report, a.columns, "left_anti").count() == 0
    per_stage = {r[0]: r[1] for r in report.groupBy("stage").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("stage").count().collect()}
    for stage, n in per_stage.items():
        f = 0.3
        assert abs(kept.get(stage, 0) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
