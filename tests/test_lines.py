"""Typed loads of raw text lines: reasons against DuckDB, and typed values."""

import tempfile

import pytest

from conftest import assert_same_rows, duck
from stockyard.sinks.refresh import read_current
from stockyard.sources import lines


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quarantine_matches_statement(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    out = tempfile.mkdtemp(prefix="lines-")
    found = lines.typed_load_quarantine_job(spark, root, out_root=out)
    assert_same_rows(found, con, lines.QUARANTINE_SQL)
    typed = sum(read_current(spark, f"{out}/{name}").count() for name in lines.LOGS)
    assert typed + found.count() == con.execute("SELECT count(*) FROM log_lines").fetchone()[0]


def test_reasons_and_values(spark):
    # Made-up lines for the test: accepted ones and one or more for every reason.
    cases = [
        ("turnstile", " 7 , -3 ,2026-11-01 08:00:00.25, 1 ,", None),
        ("turnstile", "7,,2026-11-01 08:00:00,0,2026-11-01 08:01:00", None),
        ("Turnstile", "7,3,2026-11-01 08:00:00,1,", "log"),
        (None, "7,3,2026-11-01 08:00:00,1,", "log"),
        ("turnstile", None, "fields"),
        ("turnstile", "", "fields"),
        ("turnstile", "7,3,2026-11-01 08:00:00,1", "fields"),
        ("turnstile", "+7,3,2026-11-01 08:00:00,1,", "type"),
        ("turnstile", "9223372036854775808,3,2026-11-01 08:00:00,1,", "type"),
        ("turnstile", ",3,2026-02-30 08:00:00,1,", "type"),
        ("turnstile", "7,3,2026-11-01T08:00:00,1,", "type"),
        ("turnstile", "-7,3,,1,", "missing"),
        ("turnstile", "-7,3,2026-11-01 08:00:00,1,", "range"),
        ("turnstile", "7,3,2026-11-01 08:00:00,5000000000,", "range"),
    ]
    raw = spark.createDataFrame([(i, *c[:2]) for i, c in enumerate(cases)],
                                "line_id long, log_name string, line string")
    judged = lines.judge_lines(raw)
    assert [r["reason"] for r in judged.orderBy("line_id").collect()] == [c[2] for c in cases]
    typed = lines.typed_lines(judged, "turnstile").orderBy("office_id").collect()
    assert [(r["employee_id"], r["office_id"], str(r["dt"]), r["is_in"]) for r in typed] == [
        (7, None, "2026-11-01 08:00:00", 0), (7, -3, "2026-11-01 08:00:00", 1)]
