"""Small worked cases with their expected report rows, one case for each rule.

All rows are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest

from stockyard.plans.orders import jobs as orders
from stockyard.plans.shifts import jobs as shifts
from stockyard.sources.schemas import INPUTS


def at(day, time="00:00"):
    return dt.datetime.fromisoformat(f"2024-01-{day:02d} {time}:00")


def write_tables(spark, tables):
    root = tempfile.mkdtemp(prefix="worked-")
    for name, rows in tables.items():
        (spark.createDataFrame(rows, INPUTS[name]).coalesce(1)
         .write.parquet(os.path.join(root, f"{name}.parquet")))
    return root


# Position: item, then status and day of every change in the order of the log.
POSITIONS = {
    1: (101, (18, 1), (27, 2)), 2: (102, (18, 1), (27, 2)), 3: (103, (18, 1), (27, 2)),
    4: (104, (18, 1), (36, 2)), 5: (105, (18, 1), (23, 2)), 6: (106, (18, 2), (23, 3)),
    7: (107, (18, 1), (23, 2)), 8: (108, (18, 1), (18, 3)), 9: (109, (18, 1), (4, 2)),
    10: (110, (18, 1), (8, 2)), 11: (111, (4, 1)), 12: (0, (18, 1)), 13: (113, (18, 1), (99, 2)),
    14: (114, (18, 1)), 15: (115, (18, 1)), 16: (115, (18, 1)), 17: (117, (18, 1)),
    18: (117, (18, 2)), 19: (119, (18, 5), (4, 2)),
}
# Position: stage, day, place.
STAGES = {
    1: (9, 3, 0),     # a state beats a status
    2: (8, 3, 12),    # only the latest state counts; deleted and unset places are skipped
    3: (7, 2, 11),    # stage 7 beats stage 6
    4: (3, 2, 0),     # stage 3 beats stage 6
    5: (6, 3, 0),     # stage 6 beats a later stage 5
    6: (5, 4, 0),     # an operation has to come after the position's start
    7: (4, 2, 99),    # the place is missing from the dictionary
    8: (2, 3, 0),     # a position starts with its last status 18
    9: (1, 2, 0),
    15: (9, 2, 0),    # one position claims the item's state ...
    16: (2, 1, 0),    # ... and the other falls through
    17: (2, 1, 0),
    18: (6, 3, 0),    # the latest start before the operation wins
    19: (1, 5, 0),    # the status follows the log's order, the time is the latest
}


def test_order_stages(spark):
    due = dt.date(2024, 2, 1)
    log = [(100 * position + i, position, item, status, at(day), due, int(position != 14))
           for position, (item, *changes) in POSITIONS.items()
           for i, (status, day) in enumerate(changes)]
    root = write_tables(spark, {
        "order_log": log,
        "item_states": [(101, "OTH", at(2)), (101, "FTC", at(3)), (102, "FIS", at(2)),
                        (102, "OTH", at(3)), (115, "FIS", at(2))],
        "item_places": [(102, 11, at(2), 0), (102, 12, at(3), 0), (102, 11, at(4), 1),
                        (102, 0, at(5), 0), (103, 11, at(2), 0), (107, 99, at(1), 0)],
        "operations": [(item, 1, kind, at(day), None) for item, kind, day in [
            (103, 16021, 3), (104, 16021, 3), (105, 30001, 3), (105, 1004, 4), (106, 16021, 2),
            (106, 1204, 4), (108, 1007, 2), (117, 16021, 3)]],
        "dim_place": [(11, 1100), (12, 1106)],
    })
    report = orders.order_stage_report_compute(spark, root).collect()
    assert {r["position_id"]: (r["stage"], r["dt_stage"].day, r["mx"]) for r in report} == STAGES
    assert len(report) == len(STAGES) and {r["delivery_dt"] for r in report} == {due}


# Employee: passes in order; + is an entry, - an exit.
PASSES = {
    1: "+10 08:00 -10 16:00 +11 08:00 -11 12:00 +11 13:00 -11 17:00 +14 08:59",
    2: "+12 08:00 -12 18:00 +14 01:00",
    3: "+14 05:00",
    4: "+12 08:00 -12 16:00 +14 04:00 -14 10:00 +14 11:00",
    5: "+09 08:00 +11 08:00 -11 16:00 +14 06:00",
    6: "+12 08:00 -12 16:00 +14 00:59",
    7: "+14 08:00 -14 09:00 +14 16:59 -14 23:00",
    8: "+12 08:00 -12 09:59 +12 17:00 -12 20:00",
    9: "+10 08:00 +11 06:00 +12 05:00 -12 10:00",
}
SHIFTS = {
    1: ["10 08:00 10 16:00", "11 08:00 11 17:00", "14 08:59 open"],
    2: ["12 08:00 12 18:00", "14 01:00 open"],
    3: ["14 05:00 open"],
    4: ["12 08:00 12 16:00", "14 04:00 14 11:00"],
    5: ["09 08:00 11 16:00", "11 08:00 11 16:00", "14 06:00 open"],
    6: ["12 08:00 12 16:00", "14 00:59 open"],
    7: ["14 08:00 14 23:00"],                         # 7 hours after an exit: the same shift
    8: ["12 08:00 12 09:59", "12 17:00 12 20:00"],    # 8 hours: a new one
    9: ["10 08:00 11 06:00", "12 05:00 12 10:00"],    # 22 hours after an entry, then 23
}


@pytest.fixture(scope="module")
def shift_tables(spark):
    passes = []
    for employee, text in PASSES.items():
        words = text.split()
        passes += [(employee, 1, at(int(day[1:]), time), int(day[0] == "+"), None)
                   for day, time in zip(words[::2], words[1::2])]
    work = [(1, 1004, at(9, "23:59")), (1, 1004, at(10)), (1, 1004, at(13, "09:00")),
            (1, 16021, at(14, "10:00")), (5, 7777, at(14, "07:00"))]
    return write_tables(spark, {
        "turnstile": passes, "operations": [(1, *w, None) for w in work],
        "dim_employee": [(1, 100), (5, 10)],
        "dim_department": [(100, 10, None), (10, 1, None)],
        "dim_prodtype": [(1004, 2, None), (16021, 1, None)]})


def test_shifts(spark, shift_tables):
    found = {}
    for r in shifts.shift_intervals_job(spark, shift_tables, as_of="2024-01-15 00:00:00").collect():
        end = r["dt_smena_end"]
        found.setdefault(r["employee_id"], []).append(
            f"{r['dt_smena_start']:%d %H:%M} " + (f"{end:%d %H:%M}" if end else "open"))
    assert {k: sorted(v) for k, v in found.items()} == SHIFTS


def test_long_shift_report(spark, shift_tables):
    report = shifts.long_shift_report_compute(spark, shift_tables, as_of="2024-01-15 00:00:00")
    columns = ["employee_id", "parent2_dept_id", "prodtype_id", "diff_h", "avg_smena_duration",
               "ProdTypePart_id", "qty_opers"]
    assert sorted(map(tuple, report.select(*columns).collect())) == [
        (1, 1, 1004, 15, 8.0, 2, 2), (1, 1, 16021, 15, 8.0, 1, 1),
        (2, 0, 0, 22, 10.0, 0, 0), (5, 0, 7777, 17, 32.0, 0, 1)]
