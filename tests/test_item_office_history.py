"""Storage order, item histories, office workload and late passes against plain computations."""

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from stockyard.plans.orders.jobs import item_timeline_job
from stockyard.plans.orders.statements import ITEM_TIMELINE_SQL
from stockyard.plans.places import fifo
from stockyard.plans.places.fifo import storage_fifo_breaks
from stockyard.plans.places.jobs import storage_fifo_breaks_job
from stockyard.plans.places.statements import STORAGE_FIFO_BREAKS_SQL
from stockyard.plans.shifts.jobs import long_shift_late_data_audit_job
from stockyard.plans.shifts.late_data import late_data_audit
from stockyard.plans.shifts.statements import long_shift_alerts_sql
from stockyard.plans.workforce.jobs import office_workload_hourly_job
from stockyard.plans.workforce.statements import OFFICE_WORKLOAD_HOURLY_SQL
from stockyard.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [(storage_fifo_breaks_job, STORAGE_FIFO_BREAKS_SQL),
                                      (item_timeline_job, ITEM_TIMELINE_SQL),
                                      (office_workload_hourly_job, OFFICE_WORKLOAD_HOURLY_SQL)])
def test_equals_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_fifo_breaks_of_nested_stays(spark):
    # Made-up moves of five items to place 7: item 1 never leaves; 2 leaves before it; 3 came
    # with 2 and leaves later, 4 came last and left at the same time as 3; 5 left before 2 came.
    day = lambda d: dt.datetime(2026, 9, d)
    moves = [(1, 7, day(2)), (2, 7, day(3)), (2, 0, day(5)), (3, 7, day(3)), (3, 8, day(9)),
             (4, 7, day(4)), (4, 0, day(9)), (5, 7, day(1)), (5, 0, day(2)), (5, 0, day(3))]
    df = spark.createDataFrame([(*m, 0) for m in moves],
                               "item_id long, mx long, dt timestamp_ntz, isdeleted int")
    rows = {r.mx: tuple(r)[1:] for r in storage_fifo_breaks(df).collect()}
    assert rows == {7: (5, 4, 3, 3), 8: (1, 0, 0, 0)}
    assert storage_fifo_breaks(df.limit(0)).count() == 0


def test_fifo_breaks_of_busy_places(spark):
    # Made-up stays: place 7 has several blocks of them, many with the same begin or end.
    import numpy as np
    draw = np.random.default_rng(5)
    begin, length = draw.integers(0, 3000, 6000), draw.integers(1, 2000, 6000)
    end = np.where(draw.random(6000) < 0.1, fifo.OPEN, begin + length)
    place = np.where(np.arange(6000) < 5800, 7, 8)
    stays = spark.createDataFrame(list(zip(place.tolist(), begin.tolist(), end.tolist())),
                                  "mx long, begin long, end long")
    want = {}
    for mx in (7, 8):
        b, e = begin[place == mx], end[place == mx]
        want[mx] = int(((b[:, None] < b) & (e[:, None] > e)).sum())
    assert dict(map(tuple, fifo._overtakings(stays).select("mx", "breaks").collect())) == want


def test_fifo_breaks_do_not_copy_the_stays_of_small_places(spark, small):
    stays = fifo.storage_stays(read_table(spark, small, "item_places")).selectExpr(
        "mx", "unix_seconds(cast(dt AS timestamp)) AS begin",
        "coalesce(unix_seconds(cast(next_dt AS timestamp)), 1L << 33) AS end")
    numbered = []
    write = fifo.materialize
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fifo, "materialize", lambda df, what: numbered.append(write(df, what)) or numbered[-1])
        fifo._overtakings(stays.where("mx != 0")).collect()
    assert [df.count() for df in numbered] == [0]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_late_data_audit_equals_both_reports(spark, request, folder):
    root = request.getfixturevalue(folder)
    start, hours = dt.datetime(2026, 11, 18, 0, 18), 48
    con, want = duck(root), set()
    for run in (start + dt.timedelta(hours=h) for h in range(hours)):
        con.execute(f"CREATE OR REPLACE TEMP TABLE loaded AS SELECT * FROM turnstile "
                    f"WHERE load_dt <= TIMESTAMP '{run}'")
        now = set(con.execute(long_shift_alerts_sql(str(run))).fetchall())
        then = set(con.execute(long_shift_alerts_sql(str(run), "loaded")).fetchall())
        want |= {(*r, "false_alarm") for r in then - now} | {(*r, "missed") for r in now - then}
    got = long_shift_late_data_audit_job(spark, root, start, start + dt.timedelta(hours=hours - 1))
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_no_late_data_no_errors(spark, small):
    from pyspark.sql import functions as F
    passes = read_table(spark, small, "turnstile").withColumn("load_dt", F.col("dt"))
    assert late_data_audit(passes, ["2026-11-20 14:18:00", "2026-11-21 03:18:00"]).count() == 0
