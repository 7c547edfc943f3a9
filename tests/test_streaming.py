"""Streaming jobs: fed the log in shuffled pieces, one file per micro-batch, and restarted,
they must end in the same table as the batch queries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from stockyard.plans.orders import statements as order_ref
from stockyard.plans.shifts import statements as shift_ref
from stockyard.plans.workforce import statements as workforce_ref
from stockyard.sources.tables import read_table
from stockyard.streaming import jobs

PIECES = 4

LAST_PLACE_SQL = """
SELECT item_id, mx, dt dt_max FROM (
  SELECT item_id, mx, dt, row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, mx DESC) rn
  FROM item_places WHERE isdeleted = 0 AND mx <> 0) WHERE rn = 1
"""

PER_MINUTE_SQL = """
SELECT date_trunc('minute', dt) AS "minute", prodtype_id, count(*) operations
FROM operations GROUP BY 1, 2
"""


def split_copy(spark, root, name, folder, until=None):
    """Write ``name`` as PIECES files in random row order (late rows arrive first or last)."""
    df = read_table(spark, root, name)
    if until:
        df = df.where(F.col("dt") <= F.lit(until).cast("timestamp_ntz"))
    df = df.orderBy(F.rand(7)).repartition(PIECES)
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def run_twice(job, spark, root, out):
    """Run the stream over the first files, then restart it over everything."""
    job(spark, root, out_root=out, max_files_per_trigger=1)
    return job(spark, root, out_root=out, max_files_per_trigger=1)


@pytest.mark.parametrize("job,log,sql", [
    (jobs.turnstile_presence_stream_job, "turnstile",
     "SELECT employee_id, last_dt, last_is_in FROM (" + workforce_ref.EMPLOYEE_LAST_EVENT_SQL + ")"),
    (jobs.order_position_state_stream_job, "order_log", order_ref.ORDER_POSITION_SNAPSHOT_SQL),
    (jobs.item_place_stream_job, "item_places", LAST_PLACE_SQL),
    (jobs.operations_per_minute_stream_job, "operations", PER_MINUTE_SQL),
], ids=["presence", "position_state", "item_place", "per_minute"])
def test_stream_matches_batch(spark, odd, job, log, sql):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    split_copy(spark, odd, log, folder)
    out = run_twice(job, spark, folder, tempfile.mkdtemp(prefix="stream-out-"))
    assert_same_rows(out, duck(odd), sql)


def test_long_shift_alerts_match_batch_at_latest_pass(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    # Passes up to a time when a long shift is open, so the alert set is not empty.
    split_copy(spark, small, "turnstile", folder, until="2026-11-25 14:18:00")
    for name in ("dim_employee", "dim_department"):
        read_table(spark, small, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    home = tempfile.mkdtemp(prefix="stream-out-")
    out = run_twice(jobs.long_shift_alert_stream_job, spark, folder, home)
    con = duck(folder)
    latest = con.execute("SELECT max(dt) FROM turnstile").fetchone()[0]
    assert out.count() > 0
    sql = f"WITH {shift_ref.shift_ctes(str(latest))} SELECT * FROM long_s"
    assert_same_rows(out, con, sql)
    # Replaying the change log (opened minus closed) gives the current alert set.
    from stockyard.streaming.jobs import LongShiftAlertSink
    log = LongShiftAlertSink(home, None).change_log(spark)
    cols = out.columns
    replay = (log.where("change = 'opened'").select(*cols)
              .exceptAll(log.where("change = 'closed'").select(*cols)))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, out.collect()))


def test_keyed_sink_keeps_the_latest_value_and_takes_a_batch_twice(spark):
    from stockyard.streaming.keyed import KeyedTableSink
    schema = "k long, v long"
    sink = KeyedTableSink(tempfile.mkdtemp(prefix="keyed-") + "/table", ["k"],
                          spark.createDataFrame([], schema).schema)
    assert sink.current(spark).count() == 0
    # Made-up micro-batches: absolute values per changed key.
    batches = [[(1, 10), (2, 20)], [(2, 21)], [(3, 30)], [(1, 9)], [(4, 40)]]
    for i, rows in [*enumerate(batches), (3, batches[3])]:
        sink(spark.createDataFrame(rows, schema), i)
    assert sorted(map(tuple, sink.current(spark).collect())) == [(1, 9), (2, 21), (3, 30), (4, 40)]
