"""Sinks: a failed publication leaves the previous version readable; appends happen once."""

import os
import tempfile

from stockyard.sinks.refresh import publish_full_refresh, read_current
from stockyard.sinks.snapshots import RUN_KEY, append_runs, read_snapshots, written_runs
from stockyard.sources import loads


def test_uncommitted_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    publish_full_refresh(first, root, sort_by=["k"])
    # A newer version folder without a commit marker, as a run that died mid-write leaves it.
    broken = os.path.join(root, "version=99990101T000000000000-deadbeef")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    assert sorted(map(tuple, read_current(spark, root).collect())) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(3, "c")], "k long, v string")
    publish_full_refresh(second, root, version="99990102T000000000000-00000000")
    assert [tuple(r) for r in read_current(spark, root).collect()] == [(3, "c")]


def test_append_runs_once_per_run_key(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    rows = spark.createDataFrame([(1, "r1"), (2, "r1"), (3, "r2")], f"x long, {RUN_KEY} string")
    assert append_runs(rows, root, ["r1", "r2"]) == ["r1", "r2"]
    assert append_runs(rows, root, ["r1", "r2", "r3"]) == ["r3"]
    assert set(written_runs(spark, root)) == {"r1", "r2", "r3"}
    stored = read_snapshots(spark, root, rows.schema)
    assert sorted(r["x"] for r in stored.collect()) == [1, 2, 3]


def test_typed_load_writes_both_outcomes(spark, odd):
    out = tempfile.mkdtemp(prefix="typed-")
    version = loads.typed_load(spark, odd, "turnstile", out_root=out)
    good = loads.loaded(spark, version, "turnstile").count()
    raw = spark.read.parquet(os.path.join(odd, "turnstile.parquet")).count()
    bad = (loads.quarantined(spark, version, "turnstile").count()
           if os.path.isdir(os.path.join(version, "load_status=rejected")) else 0)
    assert good + bad == raw
