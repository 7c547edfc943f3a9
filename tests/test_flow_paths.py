"""Flow between storage places and frequent operation paths against plain computations."""

import datetime as dt
from collections import Counter
from itertools import combinations, groupby

import pytest

from conftest import assert_same_rows, duck
from stockyard.plans.places.flow import exit_times
from stockyard.plans.places.jobs import storage_flow_job
from stockyard.plans.places.statements import STORAGE_MOVES_SQL
from stockyard.plans.workforce.paths import frequent_operation_paths


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_storage_flow(spark, request, folder):
    root = request.getfixturevalue(folder)
    flow = storage_flow_job(spark, root)
    assert_same_rows(flow, duck(root), STORAGE_MOVES_SQL,
                     ["from_type", "to_type", "moves", "share", "mean_seconds"])
    rows = flow.collect()
    left = {r.from_type: r.exit_seconds for r in rows} | {None: 0.0}
    for kind, seconds in left.items():
        onward = [r for r in rows if r.from_type == kind and left.get(r.to_type) is not None]
        if kind is not None and seconds is not None:
            total = sum(r.moves * (r.mean_seconds + left[r.to_type]) for r in onward)
            assert total / sum(r.moves for r in onward) == pytest.approx(seconds)


def test_exit_times_leave_dead_ends_out():
    # Half of the stays in 1 lead outside, half to 2 and back; 3 and 4 only lead to each other.
    moves = [(1, None, 5, 50), (1, 2, 5, 50), (2, 1, 5, 100), (1, 3, 9, 9), (3, 4, 2, 8), (4, 3, 2, 8)]
    assert exit_times(moves) == pytest.approx({1: 40, 2: 60})
    assert exit_times([]) == {}


def test_paths_equal_all_subsequences(spark):
    # Made-up work: returns to a type, types in one second, a repeated row and work on no item.
    second = [dt.datetime(2026, 9, 1, 8, 0, s) for s in range(9)]
    work = {1: [(0, 7), (1, 8), (2, 7), (2, 9), (2, 9)], 2: [(0, 7), (0, 8), (3, 7)],
            3: [(5, 8), (6, 9), (7, 7), (8, 7)], 4: [(0, 9)], 0: [(0, 7), (1, 7)]}
    rows = [(item, kind, second[s]) for item, ops in work.items() for s, kind in ops]
    table = spark.createDataFrame(rows, "item_id long, prodtype_id long, dt timestamp_ntz")
    followers = Counter()
    for item in (1, 2, 3, 4):
        ops = sorted(set(work[item]))
        found = {">".join(str(k) for _, k in some) for n in range(2, len(ops) + 1)
                 for some in combinations(ops, n) if len(list(groupby(s for s, _ in some))) == n}
        followers.update(found)
    for percent in (25, 50, 75):
        got = {r.path: r["items"] for r in frequent_operation_paths(table, percent).collect()}
        assert got == {p: n for p, n in followers.items() if 100 * n >= percent * 4}
    assert frequent_operation_paths(table.limit(0)).count() == 0
