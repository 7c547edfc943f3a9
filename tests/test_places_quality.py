"""Storage-place, data-quality and order-history queries against their DuckDB statements."""

import pytest

from conftest import assert_same_rows, duck
from stockyard.plans.orders import jobs as order_jobs
from stockyard.plans.orders import statements as order_ref
from stockyard.plans.places import jobs as place_jobs
from stockyard.plans.places import statements as place_ref
from stockyard.plans.quality import jobs as quality_jobs
from stockyard.plans.quality import statements as quality_ref

CASES = [
    (place_jobs.place_occupancy_job, place_ref.PLACE_OCCUPANCY_SQL),
    (place_jobs.place_type_item_counts_job, place_ref.PLACE_TYPE_ITEM_COUNTS_SQL),
    (place_jobs.item_moves_per_day_job, place_ref.ITEM_MOVES_PER_DAY_SQL),
    (place_jobs.item_place_at_operation_job, place_ref.ITEM_PLACE_AT_OPERATION_SQL),
    (place_jobs.item_state_at_operation_job, place_ref.ITEM_STATE_AT_OPERATION_SQL),
    (quality_jobs.dimension_misses_job, quality_ref.DIMENSION_MISSES_SQL),
    (quality_jobs.duplicate_row_counts_job, quality_ref.DUPLICATE_ROW_COUNTS_SQL),
    (quality_jobs.state_code_anomalies_job, quality_ref.STATE_CODE_ANOMALIES_SQL),
    (order_jobs.order_log_dedup_job, order_ref.ORDER_LOG_DEDUP_SQL),
    (order_jobs.position_current_row_job, order_ref.POSITION_CURRENT_ROW_SQL),
    (order_jobs.status_dwell_times_job, order_ref.STATUS_DWELL_TIMES_SQL),
    (order_jobs.late_order_rows_job, order_ref.LATE_ORDER_ROWS_SQL),
    (order_jobs.delivery_date_changes_job, order_ref.DELIVERY_DATE_CHANGES_SQL),
    (order_jobs.shared_item_groups_job, order_ref.SHARED_ITEM_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_statements(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)
