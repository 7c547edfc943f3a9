"""The log of long-shift alerts against the alert set computed anew after every delivery."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck
from stockyard.plans.shifts.statements import shift_ctes
from stockyard.sources.tables import read_table
from stockyard.streaming.alert_changes import AlertChangeSink
from stockyard.streaming.jobs import long_shift_alert_changes_job

UNTIL = "2026-10-15 00:00:00"


def replayed(root):
    """Changes between the alert sets after each six hours of deliveries, one by one."""
    con = duck(root)
    con.execute(f"""CREATE TABLE passes AS SELECT *, time_bucket(INTERVAL 6 HOUR, load_dt,
                    TIMESTAMP '2026-01-01') block FROM turnstile WHERE load_dt < '{UNTIL}'""")
    before, changes = set(), set()
    for (block,) in con.execute("SELECT DISTINCT block FROM passes ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW turnstile AS SELECT * FROM passes WHERE block <= '{block}'")
        latest = con.execute("SELECT max(dt) FROM turnstile").fetchone()[0]
        now = set(con.execute(f"WITH {shift_ctes(str(latest))} SELECT DISTINCT employee_id, "
                              "dt_smena_start FROM long_s").fetchall())
        changes |= {(block, *a, "opened") for a in now - before}
        changes |= {(block, *a, "closed") for a in before - now}
        before = now
    return changes


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_changes_equal_a_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = replayed(root)
    assert folder == "odd" or {c[-1] for c in want} == {"opened", "closed"}
    source, home = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    passes = read_table(spark, root, "turnstile").where(F.col("load_dt") < UNTIL)
    # Deliveries up to a block's end, then the rest after a restart.
    middle = F.col("load_dt") < "2026-09-11 12:00:00"
    for part in (passes.where(middle), passes.where(~middle)):
        part.coalesce(1).write.mode("append").parquet(os.path.join(source, "turnstile.parquet"))
        log = long_shift_alert_changes_job(spark, source, out_root=home)
    # A batch that runs once more after a stop changes nothing.
    AlertChangeSink(home)(passes.where(~middle), 1)
    got = [(r.batch_start, r.employee_id, r.dt_smena_start, r.change)
           for r in AlertChangeSink(home).changes(spark).collect()]
    assert len(got) == len(set(got)) == log.count() and set(got) == want
