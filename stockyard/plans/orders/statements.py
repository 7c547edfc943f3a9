"""DuckDB statements of what the order queries return, used to test them.

Each constant is a complete query over views named like the input tables.
They are written independently of the Spark plans: ranking windows instead
of aggregates, and the stage cascade as nine sequential claims over a
shrinking set of remaining positions.
"""

ORDER_POSITION_SNAPSHOT_SQL = """
WITH m AS (SELECT * FROM order_log WHERE is_marketplace = 1),
it AS (
  SELECT position_id, item_id FROM (
    SELECT position_id, item_id,
           row_number() OVER (PARTITION BY position_id ORDER BY log_id DESC, item_id DESC) rn
    FROM m WHERE item_id IS NOT NULL) WHERE rn = 1),
st AS (
  SELECT position_id, status_id FROM (
    SELECT position_id, status_id,
           row_number() OVER (PARTITION BY position_id ORDER BY log_id DESC, status_id DESC) rn
    FROM m) WHERE rn = 1),
ag AS (
  SELECT position_id, max(dt) dt, max(dt) FILTER (WHERE status_id = 18) dt_start,
         max(delivery_dt) delivery_dt
  FROM m GROUP BY position_id)
SELECT coalesce(it.item_id, 0)::BIGINT item_id, ag.position_id, st.status_id, ag.dt,
       ag.dt_start, ag.delivery_dt
FROM ag LEFT JOIN it USING (position_id) JOIN st USING (position_id)
"""

ACTIVE_MARKETPLACE_POSITIONS_SQL = f"""
SELECT * FROM ({ORDER_POSITION_SNAPSHOT_SQL}) s
WHERE item_id > 0 AND status_id NOT IN (1, 8, 14) AND dt_start IS NOT NULL
"""

ITEM_LAST_PLACE_SQL = """
SELECT item_id, mx, dt dt_max FROM (
  SELECT item_id, mx, dt,
         row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, mx DESC) rn
  FROM item_places WHERE isdeleted = 0 AND mx != 0) WHERE rn = 1
"""

POSITIONS_WITH_PLACE_SQL = f"""
SELECT a.item_id, a.position_id, a.status_id, coalesce(p.mx, 0)::BIGINT mx, a.dt, a.dt_start,
       a.delivery_dt
FROM ({ACTIVE_MARKETPLACE_POSITIONS_SQL}) a LEFT JOIN ({ITEM_LAST_PLACE_SQL}) p USING (item_id)
"""

ITEM_LATEST_STATE_SQL = """
SELECT item_id, state_id, dt dt_max FROM (
  SELECT item_id, state_id, dt,
         row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, state_id DESC) rn
  FROM item_states WHERE state_id IS NOT NULL) WHERE rn = 1
"""

ITEM_STAGE_EVIDENCE_SQL = f"""
WITH items AS (SELECT DISTINCT item_id FROM ({POSITIONS_WITH_PLACE_SQL}) p),
s AS ({ITEM_LATEST_STATE_SQL}),
lp AS ({ITEM_LAST_PLACE_SQL}),
ops AS (
  SELECT item_id,
         max(dt) FILTER (WHERE prodtype_id IN (16021, 30001)) op6_dt,
         max(dt) FILTER (WHERE prodtype_id IN (1004, 1204, 1007)) op5_dt
  FROM operations GROUP BY item_id)
SELECT i.item_id, s.state_id, s.dt_max state_dt, coalesce(lp.mx, 0)::BIGINT mx,
       coalesce(d.mx_type_id, 0)::BIGINT mx_type_id, lp.dt_max place_dt, ops.op6_dt, ops.op5_dt
FROM items i
LEFT JOIN s USING (item_id)
LEFT JOIN lp USING (item_id)
LEFT JOIN ops USING (item_id)
LEFT JOIN dim_place d ON d.mx = coalesce(lp.mx, 0)
"""

# The cascade as sequential claims: each rule takes positions from what the
# previous rules left, exactly in priority order 9, 8, 7, 3, 6, 5, 4, 2, 1.
_CASCADE_CTES = f"""
r0 AS ({POSITIONS_WITH_PLACE_SQL}),
ev AS ({ITEM_STAGE_EVIDENCE_SQL}),
c9 AS (
  SELECT p.position_id, 9 stage, ev.state_dt dt_stage
  FROM (SELECT item_id, min(position_id) position_id FROM r0 GROUP BY item_id) p
  JOIN ev USING (item_id) WHERE ev.state_id IN ('FTC', 'FIS')),
r1 AS (SELECT * FROM r0 WHERE position_id NOT IN (SELECT position_id FROM c9)),
c8 AS (
  SELECT p.position_id, 8 stage, ev.place_dt dt_stage
  FROM (SELECT item_id, min(position_id) position_id FROM r1 GROUP BY item_id) p
  JOIN ev USING (item_id) WHERE ev.mx_type_id IN (1106, 1107)),
r2 AS (SELECT * FROM r1 WHERE position_id NOT IN (SELECT position_id FROM c8)),
c7 AS (SELECT position_id, 7 stage, dt dt_stage FROM r2 WHERE status_id = 27),
r3 AS (SELECT * FROM r2 WHERE position_id NOT IN (SELECT position_id FROM c7)),
c3 AS (SELECT position_id, 3 stage, dt dt_stage FROM r3 WHERE status_id = 36),
r4 AS (SELECT * FROM r3 WHERE position_id NOT IN (SELECT position_id FROM c3)),
c6 AS (
  SELECT position_id, 6 stage, op6_dt dt_stage FROM (
    SELECT r4.position_id, ev.op6_dt,
           row_number() OVER (PARTITION BY r4.item_id ORDER BY r4.dt_start DESC, r4.position_id) rn
    FROM r4 JOIN ev USING (item_id) WHERE r4.dt_start < ev.op6_dt) WHERE rn = 1),
r5 AS (SELECT * FROM r4 WHERE position_id NOT IN (SELECT position_id FROM c6)),
c5 AS (
  SELECT position_id, 5 stage, op5_dt dt_stage FROM (
    SELECT r5.position_id, ev.op5_dt,
           row_number() OVER (PARTITION BY r5.item_id ORDER BY r5.dt_start DESC, r5.position_id) rn
    FROM r5 JOIN ev USING (item_id) WHERE r5.dt_start < ev.op5_dt) WHERE rn = 1),
r6 AS (SELECT * FROM r5 WHERE position_id NOT IN (SELECT position_id FROM c5)),
c4 AS (SELECT position_id, 4 stage, dt dt_stage FROM r6 WHERE status_id = 23),
r7 AS (SELECT * FROM r6 WHERE position_id NOT IN (SELECT position_id FROM c4)),
c2 AS (SELECT position_id, 2 stage, dt dt_stage FROM r7 WHERE status_id = 18),
r8 AS (SELECT * FROM r7 WHERE position_id NOT IN (SELECT position_id FROM c2)),
c1 AS (SELECT position_id, 1 stage, dt dt_stage FROM r8 WHERE status_id = 4),
claims AS (
  SELECT * FROM c9 UNION ALL SELECT * FROM c8 UNION ALL SELECT * FROM c7
  UNION ALL SELECT * FROM c3 UNION ALL SELECT * FROM c6 UNION ALL SELECT * FROM c5
  UNION ALL SELECT * FROM c4 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c1),
report AS (
  SELECT r0.item_id, r0.position_id, r0.mx, c.stage::BIGINT stage, c.dt_stage, r0.delivery_dt
  FROM claims c JOIN r0 USING (position_id))
"""

ORDER_STAGE_REPORT_SQL = f"WITH {_CASCADE_CTES} SELECT * FROM report"

STAGE_COUNTS_SQL = f"""
WITH {_CASCADE_CTES}
SELECT stage, count(*)::BIGINT positions FROM report GROUP BY stage
"""

UNSTAGED_POSITIONS_SQL = f"""
WITH {_CASCADE_CTES}
SELECT * FROM r0 WHERE position_id NOT IN (SELECT position_id FROM report)
"""

DELIVERY_BACKLOG_SQL = f"""
WITH {_CASCADE_CTES}
SELECT delivery_dt, stage, count(*)::BIGINT positions FROM report GROUP BY delivery_dt, stage
"""

IDLE_POSITIONS_SQL = f"""
WITH {_CASCADE_CTES},
seen AS (
  SELECT position_id, dt, 'order_log' log FROM r0
  UNION ALL SELECT position_id, o.dt, 'operations' FROM r0 JOIN operations o USING (item_id)
  UNION ALL SELECT position_id, s.dt, 'item_states' FROM r0 JOIN item_states s USING (item_id)
  UNION ALL SELECT position_id, p.dt, 'item_places' FROM r0 JOIN item_places p USING (item_id)
            WHERE p.isdeleted = 0),
newest AS (SELECT * FROM seen QUALIFY
           row_number() OVER (PARTITION BY position_id ORDER BY dt DESC, log) = 1),
ends AS (SELECT greatest((SELECT max(dt) FROM order_log), (SELECT max(dt) FROM operations),
                         (SELECT max(dt) FROM item_states), (SELECT max(dt) FROM item_places)) t)
SELECT r0.position_id, r0.item_id, r0.mx, report.stage, n.dt last_dt, n.log last_log,
       date_diff('second', n.dt, t) idle_seconds
FROM ends, r0 JOIN newest n USING (position_id) LEFT JOIN report USING (position_id)
"""

SHARED_ITEM_POSITIONS_SQL = f"""
SELECT item_id, count(*)::BIGINT positions, list_sort(list(position_id)) position_ids
FROM ({ACTIVE_MARKETPLACE_POSITIONS_SQL}) a GROUP BY item_id HAVING count(*) >= 2
"""

OPERATION_POSITION_ASOF_SQL = f"""
WITH a AS ({ACTIVE_MARKETPLACE_POSITIONS_SQL}),
op AS (SELECT item_id, max(dt) op_dt FROM operations WHERE prodtype_id IN (16021, 30001)
       GROUP BY item_id)
SELECT item_id, op_dt, position_id, dt_start FROM (
  SELECT op.item_id, op.op_dt, a.position_id, a.dt_start,
         row_number() OVER (PARTITION BY op.item_id ORDER BY a.dt_start DESC, a.position_id) rn
  FROM op JOIN a ON a.item_id = op.item_id AND a.dt_start < op.op_dt) WHERE rn = 1
"""


def report_as_of_sql(as_of: str) -> str:
    """The report over histories cut at ``as_of`` (views shadowed by CTEs)."""
    cut = f"dt <= TIMESTAMP '{as_of}'"
    return f"""
WITH order_log AS (SELECT * FROM order_log WHERE {cut}),
item_places AS (SELECT * FROM item_places WHERE {cut}),
item_states AS (SELECT * FROM item_states WHERE {cut}),
operations AS (SELECT * FROM operations WHERE {cut}),
{_CASCADE_CTES}
SELECT * FROM report
"""


ORDER_STAGE_REPORT_AS_OF_SQL = report_as_of_sql("2026-11-15 00:00:00")

ORDER_STAGE_CHANGES_SQL = f"""
WITH a AS ({report_as_of_sql("2026-11-20 00:00:00")}),
b AS ({report_as_of_sql("2026-11-27 00:00:00")})
SELECT coalesce(a.position_id, b.position_id) position_id, a.stage stage_from, b.stage stage_to,
       a.dt_stage dt_stage_from, b.dt_stage dt_stage_to
FROM a FULL OUTER JOIN b ON a.position_id = b.position_id
WHERE a.stage IS DISTINCT FROM b.stage
"""

STAGE_TRANSITION_MATRIX_SQL = f"""
WITH a AS ({report_as_of_sql("2026-11-20 00:00:00")}),
b AS ({report_as_of_sql("2026-11-27 00:00:00")})
SELECT a.stage stage_from, b.stage stage_to, count(*)::BIGINT positions
FROM a FULL OUTER JOIN b ON a.position_id = b.position_id
GROUP BY a.stage, b.stage
"""

ORDER_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM order_log"

POSITION_CURRENT_ROW_SQL = """
SELECT log_id, position_id, item_id, status_id, dt, delivery_dt, is_marketplace FROM (
  SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY log_id DESC) rn
  FROM (SELECT DISTINCT * FROM order_log)) WHERE rn = 1
"""

STATUS_DWELL_TIMES_SQL = """
SELECT log_id, position_id, status_id, dt, next_dt,
       date_diff('second', dt, next_dt) dwell_seconds FROM (
  SELECT *, lead(dt) OVER (PARTITION BY position_id ORDER BY dt, log_id) next_dt
  FROM (SELECT DISTINCT * FROM order_log))
"""

LATE_ORDER_ROWS_SQL = """
SELECT log_id, position_id, dt, prior_max_dt, date_diff('second', dt, prior_max_dt) lag_seconds
FROM (SELECT *, max(dt) OVER (PARTITION BY position_id ORDER BY log_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) prior_max_dt
      FROM (SELECT DISTINCT * FROM order_log))
WHERE dt < prior_max_dt
"""

DELIVERY_DATE_CHANGES_SQL = """
SELECT position_id, arg_min(delivery_dt, log_id) first_delivery_dt,
       arg_max(delivery_dt, log_id) last_delivery_dt, count(DISTINCT delivery_dt) dates
FROM order_log WHERE delivery_dt IS NOT NULL GROUP BY position_id
HAVING count(DISTINCT delivery_dt) >= 2
"""

SHARED_ITEM_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT position_id, item_id FROM order_log WHERE item_id > 0),
pp AS (SELECT DISTINCT a.position_id p, b.position_id q FROM e a JOIN e b USING (item_id)),
reach(p, q) AS (
  SELECT p, q FROM pp
  UNION
  SELECT r.p, pp.q FROM reach r JOIN pp ON pp.p = r.q),
g AS (SELECT p position_id, min(q) group_id FROM reach GROUP BY p)
SELECT position_id, group_id, count(*) OVER (PARTITION BY group_id) group_positions FROM g
"""


def stage_rows_sql(stage: int) -> str:
    """Report rows of one stage."""
    return f"SELECT * FROM ({ORDER_STAGE_REPORT_SQL}) WHERE stage = {int(stage)}"


STAGE_9_ITEM_STATE_SQL = stage_rows_sql(9)
STAGE_8_PLACE_TYPE_SQL = stage_rows_sql(8)
STAGE_7_STATUS_SQL = stage_rows_sql(7)
STAGE_3_STATUS_SQL = stage_rows_sql(3)
STAGE_6_OPERATION_SQL = stage_rows_sql(6)
STAGE_5_OPERATION_SQL = stage_rows_sql(5)
STAGE_4_STATUS_SQL = stage_rows_sql(4)
STAGE_2_STATUS_SQL = stage_rows_sql(2)
STAGE_1_STATUS_SQL = stage_rows_sql(1)

_RUNS = [f"2026-11-{day} {hour}:12:00" for day in range(18, 26) for hour in ("00", "12")]

#: The report of every run, then runs of equal stages by the difference of two numberings.
ORDER_STAGE_HISTORY_SQL = f"""
WITH reports AS (
  {" UNION ALL ".join(
      f"SELECT {i} run, TIMESTAMP '{run}' run_dt, position_id, stage FROM ({report_as_of_sql(run)})"
      for i, run in enumerate(_RUNS))}),
marked AS (SELECT *, run - row_number() OVER (PARTITION BY position_id, stage ORDER BY run) stretch
           FROM reports)
SELECT position_id, min(run_dt) first_run, max(run_dt) last_run, stage, count(*) runs
FROM marked GROUP BY position_id, stage, stretch
"""

ITEM_TIMELINE_SQL = """
WITH events AS (
  SELECT item_id, dt, 'order_log' log, status_id::VARCHAR code, position_id, NULL::BIGINT employee_id FROM order_log
  UNION SELECT item_id, dt, 'item_places', mx::VARCHAR, NULL, NULL FROM item_places WHERE isdeleted = 0
  UNION SELECT item_id, dt, 'item_states', state_id::VARCHAR, NULL, NULL FROM item_states
  UNION SELECT item_id, dt, 'operations', prodtype_id::VARCHAR, NULL, employee_id FROM operations)
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY dt, log, code NULLS FIRST, position_id NULLS FIRST,
                             employee_id NULLS FIRST) event_no
FROM events WHERE item_id > 0
"""
