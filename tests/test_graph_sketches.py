"""Graph steps at any depth and id size, and distinct-count sketches at any group size.

All rows are made up for the tests.
"""

from stockyard.operators.graph import ancestor_closure
from stockyard.plans.orders.history import shared_item_groups
from stockyard.plans.workforce.estimates import approx_distinct


def test_ancestors_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i - 1) for i in range(1, 71)], "id long, parent long")
    assert ancestor_closure(chain, "id", "parent").count() == 70 * 69 // 2


def test_shared_item_groups_with_large_ids(spark):
    p, item = 2**53 + 1, 2**62 + 5
    rows = [(p, item), (p + 1, item), (p + 1, 7), (p + 4, 7), (p + 2, 8), (p + 3, 0)]
    got = shared_item_groups(spark.createDataFrame(rows, "position_id long, item_id long"))
    assert sorted(map(tuple, got.collect())) == [
        (p, p, 3), (p + 1, p, 3), (p + 2, p + 2, 1), (p + 4, p, 3)]


def test_sketches_of_small_and_large_groups(spark):
    rows = spark.sql("SELECT 'few' AS g, id AS v FROM range(10) "
                     "UNION ALL SELECT 'many', id FROM range(200000) UNION ALL SELECT 'none', NULL")
    got = {r.g: r.n for r in approx_distinct(rows, ["g"], "v", "n").collect()}
    assert got["few"] == 10 and got["none"] == 0
    assert abs(got["many"] - 200_000) < 0.03 * 200_000
