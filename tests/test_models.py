"""Model-based queries: quality bars, held-out checks and invariants."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import duck
from stockyard.plans.models import anomalies, jobs
from stockyard.plans.shifts import jobs as shift_jobs


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_volume_forecast_beats_same_hour_last_week(spark, request, folder):
    root = request.getfixturevalue(folder)
    fc = {(r[0], r[1]): r[2] for r in jobs.operations_volume_forecast_job(spark, root).collect()}
    assert fc and all(v >= 0 for v in fc.values())
    con = duck(root)
    actual = {(r[0], r[1]): r[2] for r in con.execute("""
        SELECT date_trunc('hour', o.dt), coalesce(p.ProdTypePart_id, 0), count(*)
        FROM operations o LEFT JOIN dim_prodtype p USING (prodtype_id) GROUP BY 1, 2""").fetchall()}
    week = dt.timedelta(days=7)
    err = sum(abs(v - actual.get(k, 0)) for k, v in fc.items())
    naive = sum(abs(actual.get((h - week, g), 0) - actual.get((h, g), 0)) for h, g in fc)
    assert err <= naive
    hours = {h for h, _ in fc}
    assert min(hours) == dt.datetime(2026, 11, 24) and len(hours) == 168


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_risk_and_expected_end_cover_open_shifts(spark, request, folder):
    root = request.getfixturevalue(folder)
    risk = jobs.long_shift_risk_model_job(spark, root).collect()
    open_ = shift_jobs.open_shifts_job(spark, root).collect()
    assert len(risk) == len(open_)
    assert all(0.0 <= r["p_long"] <= 1.0 for r in risk)
    assert all(r["p_long"] == 1.0 for r in risk if r["age_h"] >= 15)
    ends = jobs.shift_length_forecast_job(spark, root).collect()
    assert all(r["expected_end"] >= r["dt_smena_start"] + dt.timedelta(hours=r["age_h"])
               for r in ends)


def test_missing_exits_end_on_an_entry(spark, odd):
    rows = jobs.missing_exit_imputation_job(spark, odd).collect()
    con = duck(odd)
    for r in rows:
        exits = con.execute("SELECT count(*) FROM turnstile WHERE employee_id = ? AND dt = ? "
                            "AND is_in = 0", [r["employee_id"], r["last_pass_dt"]]).fetchone()[0]
        assert exits == 0
        assert r["imputed_end"] >= r["last_pass_dt"]


def test_anomaly_scores_flag_a_shared_badge(spark):
    # Made-up passes for the test: employee 1 has ordinary days, employee 2 one
    # day with many quick repeated swipes at several offices.
    rows = []
    for day in range(1, 21):
        for emp in (1, 3, 4):
            rows.append((emp, 10, f"2026-11-{day:02d} 08:00:00", 1))
            rows.append((emp, 10, f"2026-11-{day:02d} 20:00:00", 0))
    for i in range(12):
        rows.append((2, 10 + i % 3, f"2026-11-05 09:{i:02d}:0{i % 3}", 1))
        rows.append((2, 10 + i % 3, f"2026-11-05 09:{i:02d}:0{i % 3 + 2}", 1))
    t = spark.createDataFrame(rows, "employee_id long, office_id long, dt string, is_in int") \
        .withColumn("dt", F.col("dt").cast("timestamp_ntz"))
    scores = anomalies.turnstile_anomaly_scores(t).orderBy(F.col("score").desc()).collect()
    assert (scores[0]["employee_id"], str(scores[0]["day"])) == (2, "2026-11-05")
    assert scores[0]["score"] > 0 and scores[-1]["score"] == 0


def test_clusters_and_stage_forecast_invariants(spark, small):
    cl = jobs.employee_work_clusters_job(spark, small).collect()
    assert len({r["employee_id"] for r in cl}) == len(cl)
    assert all(0 <= r["cluster"] < 4 for r in cl)
    fc = jobs.stage_time_forecast_job(spark, small)
    from stockyard.plans.orders import jobs as order_jobs
    assert fc.count() == order_jobs.active_marketplace_positions_job(spark, small).count()
    latest = duck(small).execute("SELECT max(dt) FROM order_log").fetchone()[0]
    assert fc.where(F.col("predicted_next_dt") < F.lit(latest)).count() == 0


def test_past_stage_forecast_beats_one_median(spark):
    """Over all staged positions, those that have not moved two weeks later included.

    For these it is only known that they take longer, so a prediction is wrong by the time it
    lies before the end of the two weeks.
    """
    from stockyard.plans.models.stage_forecast import stage_steps
    from stockyard.plans.orders import runs, stages
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    now = dt.datetime(2026, 11, 15)
    inputs = stages.read_order_inputs(spark, root)
    # A position's first new stage after the moment, and how long stages took before it.
    times = runs.scheduled_runs(now - dt.timedelta(days=28), now + dt.timedelta(days=14))
    steps = stage_steps(runs.stages_at_runs(inputs, times)).orderBy("run").collect()
    moved = {}
    for s in steps:
        if times[s["run"]] > now and s["since"] > now:
            moved.setdefault(s["position_id"], s["since"])
    known = sorted(s["seconds"] for s in steps if (s["seconds"] or 0) > 0
                   and s["since"] + dt.timedelta(seconds=s["seconds"]) <= now)
    median = dt.timedelta(seconds=known[len(known) // 2])

    def error(position, predicted):
        if position in moved:
            return abs((predicted - moved[position]).total_seconds())
        return max((times[-1] - predicted).total_seconds(), 0)

    rows = [r for r in jobs.stage_time_forecast_job(spark, root, as_of=str(now)).collect()
            if r["stage"] is not None]
    ours = sum(error(r["position_id"], r["predicted_next_dt"]) for r in rows)
    one = sum(error(r["position_id"], max(r["since"] + median, now)) for r in rows)
    assert 0 < ours < one


def test_stage_forecast_uses_those_that_waited_longer(spark):
    from stockyard.plans.models.stage_forecast import stage_time_forecast
    # Made-up report rows: positions 1 to 4 took 1, 2, 3 and 4 hours from stage 2 to stage 4;
    # position 5 has been at stage 2 for two and a half hours, over two rows; 6 has no stage.
    day, hour = dt.datetime(2026, 11, 1), dt.timedelta(hours=1)
    rows = [r for p in (1, 2, 3, 4) for r in ((p, 0, 1, 2, day), (p, 1, 3, 4, day + p * hour))]
    rows += [(5, 0, 1, 2, day), (5, 1, 3, 2, day + hour)]
    stages = spark.createDataFrame(rows, "position_id long, run int, until int, stage long, "
                                         "dt_stage timestamp_ntz")
    active = spark.createDataFrame([(p, p, day) for p in range(1, 7)],
                                   "position_id long, item_id long, dt timestamp_ntz")
    got = {r["position_id"]: r for r in
           stage_time_forecast(active, stages, 3, day + 2.5 * hour).collect()}
    assert len(got) == 6
    assert (got[5]["stage"], got[5]["since"], got[5]["samples"]) == (2, day, 4)
    assert got[5]["predicted_next_dt"] in (day + 3 * hour, day + 4 * hour)
    assert got[6]["stage"] is None and got[6]["predicted_next_dt"] > day + 2.5 * hour


def test_forgotten_exit_is_imputed_and_not_learned_from(spark):
    from stockyard.plans.models import shift_models
    # Made-up passes for the test: ten-hour days, but no exit on 1 November.
    rows = [(1, 1, "2026-11-01 08:00:00", 1)]
    for day in range(2, 8):
        rows += [(1, 1, f"2026-11-0{day} 08:00:00", 1), (1, 1, f"2026-11-0{day} 18:00:00", 0)]
    passes = _passes(spark, rows)
    past = shift_models.past_shifts(passes, "2026-11-09 12:00:00")
    assert [r["length_h"] for r in past.where("complete").collect()] == [10.0] * 6
    found = shift_models.missing_exit_imputation(passes, "2026-11-09 12:00:00").collect()
    assert [(str(r["dt_smena_start"]), str(r["imputed_end"])) for r in found] == [
        ("2026-11-01 08:00:00", "2026-11-01 18:00:00")]


def _passes(spark, rows):
    return (spark.createDataFrame(rows, "employee_id long, office_id long, dt string, is_in int")
            .withColumn("dt", F.col("dt").cast("timestamp_ntz")))


def test_risk_and_expected_end_match_a_brute_force_count(spark):
    from stockyard.plans.models import shift_models
    # Made-up passes for the test: employee 1 works 8, 8, 16 and 16 hours, employee 2 works
    # 12-hour shifts, and employee 1 has a shift open for 10 clock hours at the run time.
    rows = [(1, 1, "2026-11-01 08:00:00", 1), (1, 1, "2026-11-01 16:00:00", 0),
            (1, 1, "2026-11-02 08:00:00", 1), (1, 1, "2026-11-02 16:00:00", 0),
            (1, 1, "2026-11-03 08:00:00", 1), (1, 1, "2026-11-04 00:00:00", 0),
            (1, 1, "2026-11-05 08:00:00", 1), (1, 1, "2026-11-06 00:00:00", 0),
            (1, 1, "2026-11-07 08:00:00", 1)]
    for day in range(1, 7):
        rows += [(2, 1, f"2026-11-0{day} 07:00:00", 1), (2, 1, f"2026-11-0{day} 19:00:00", 0)]
    rows.append((2, 1, "2026-11-07 18:30:00", 1))
    dims = spark.createDataFrame([(1, 10), (2, 10)], "employee_id long, department_id long")
    as_of = "2026-11-07 18:40:00"
    got = {r["employee_id"]: r for r in
           shift_models.open_shift_estimates(_passes(spark, rows), dims, as_of).collect()}
    w = shift_models.ModelRules().prior_weight
    lengths = {1: [8, 8, 16, 16], 2: [12] * 6}
    everyone = lengths[1] + lengths[2]

    def rate(ls, age):
        at_least = [h for h in ls if h >= age]
        return len(at_least), len([h for h in at_least if h >= 15]), sum(h + 0.5 for h in at_least)

    age = 10
    s_n, s_long, s_hours = rate(everyone, age)
    p_staff = s_long / s_n
    # One department cannot differ from others, so it counts like the staff. The employees'
    # rates, 2 of 4 and 0 of 6, differ so much that one pseudo shift, the least, is enough.
    p_dept = p_staff
    e_n, e_long, e_hours = rate(lengths[1], age)
    assert got[1]["age_h"] == age
    assert abs(got[1]["p_long"] - (e_long + p_dept) / (e_n + 1)) < 1e-9
    m_staff = s_hours / s_n
    m_dept = (s_hours + w * m_staff) / (s_n + w)
    expected = max((e_hours + w * m_dept) / (e_n + w), age + 0.5)
    assert abs(got[1]["expected_hours"] - expected) < 1e-9
    assert set(got) == {1, 2}


def test_risk_compares_shifts_in_the_same_state_of_work(spark):
    from stockyard.plans.models import shift_models
    # Made-up passes for the test: on odd days all three work from the second hour on and stay 16
    # hours, on even days nobody works and all leave after 9. On the last day only 1 has worked.
    rows, work = [], []
    for day in range(1, 21):
        for e in (1, 2, 3):
            end = f"2026-10-{day + 1:02d} 00:00:00" if day % 2 else f"2026-10-{day:02d} 17:00:00"
            rows += [(e, 1, f"2026-10-{day:02d} 08:00:00", 1), (e, 1, end, 0)]
            if day % 2:
                work.append((e, f"2026-10-{day:02d} 09:30:00"))
    rows += [(e, 1, "2026-10-22 08:00:00", 1) for e in (1, 2)] + [(3, 1, "2026-10-22 12:30:00", 1)]
    work += [(1, "2026-10-22 09:10:00"), (2, "2026-10-22 13:30:00"), (None, "2026-10-22 09:00:00")]
    operations = spark.createDataFrame(work, "employee_id long, dt string").withColumn(
        "dt", F.col("dt").cast("timestamp_ntz"))
    dims = spark.createDataFrame([(1, 10), (2, 20)], "employee_id long, department_id long")
    got = {r["employee_id"]: r for r in shift_models.long_shift_risk(
        _passes(spark, rows), operations, dims, "2026-10-22 12:40:00").collect()}
    assert (got[1]["worked"], got[2]["worked"], got[3]["worked"]) == (True, False, False)
    assert got[1]["p_long"] == 1 and got[2]["p_long"] == 0 and 0 <= got[3]["p_long"] <= 1


def test_past_risk_beats_the_staff_wide_rate(spark):
    """On shifts that were open at two past moments, by log loss against what happened."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lengths = {(r["employee_id"], r["dt_smena_start"]): r["length_seconds"] / 3600
               for r in shift_jobs.shift_history_job(spark, root).collect() if r["length_seconds"]}

    def loss(p, long_):
        return -math.log(min(max(p if long_ else 1 - p, 1e-6), 1))

    ours = staff = 0.0
    for now in (dt.datetime(2026, 11, 13, 21, 30), dt.datetime(2026, 11, 17, 14, 18)):
        past = [h >= 15 for (_, start), h in lengths.items() if start + dt.timedelta(hours=h) < now]
        for r in jobs.long_shift_risk_model_job(spark, root, now).collect():
            hours = lengths.get((r["employee_id"], r["dt_smena_start"]))
            if r["age_h"] < 15 and hours:
                ours += loss(r["p_long"], hours >= 15)
                staff += loss(sum(past) / len(past), hours >= 15)
    assert 0 < ours < staff
