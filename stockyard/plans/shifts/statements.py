"""DuckDB statements of what the shift queries return, used to test them.

Written independently of the Spark plans: previous events by ``lag`` over
one row per employee and second, shift ends and per-shift counts by
correlated subqueries.
"""

DEFAULT_AS_OF = "2026-11-25 14:18:00"


def hours(a: str, b: str) -> str:
    """Clock-hour boundaries crossed from ``a`` to ``b``."""
    return f"(floor(epoch({b}) / 3600) - floor(epoch({a}) / 3600))::BIGINT"


def shift_ctes(as_of: str = DEFAULT_AS_OF) -> str:
    t = f"TIMESTAMP '{as_of}'"
    return f"""
ev AS (
  SELECT employee_id, office_id, dt, is_in FROM turnstile
  WHERE dt BETWEEN {t} - INTERVAL 14 DAY AND {t}),
secs AS (
  SELECT employee_id, dt, max(is_in) is_in FROM ev GROUP BY employee_id, dt),
lagged AS (
  SELECT employee_id, dt,
         lag(dt) OVER (PARTITION BY employee_id ORDER BY dt) prev_dt,
         lag(is_in) OVER (PARTITION BY employee_id ORDER BY dt) prev_is_in
  FROM secs),
starts AS (
  SELECT e.employee_id, e.office_id, e.dt dt_in, p.prev_dt dt_prev,
         p.prev_is_in::INTEGER is_in_prev
  FROM ev e JOIN lagged p ON e.employee_id = p.employee_id AND e.dt = p.dt
  WHERE e.is_in = 1 AND (p.prev_dt IS NULL
        OR (p.prev_is_in = 0 AND {hours('p.prev_dt', 'e.dt')} > 7)
        OR (p.prev_is_in = 1 AND {hours('p.prev_dt', 'e.dt')} > 22))),
bounds AS (
  SELECT employee_id, dt_prev b FROM starts WHERE dt_prev IS NOT NULL
  UNION ALL SELECT employee_id, max(dt) FROM ev GROUP BY employee_id),
intervals AS (
  SELECT s.employee_id, s.office_id, s.dt_in dt_smena_start,
         (SELECT min(x.b) FROM bounds x
          WHERE x.employee_id = s.employee_id AND x.b > s.dt_in) dt_smena_end
  FROM starts s),
latest AS (SELECT max(dt) latest_dt FROM turnstile WHERE dt <= {t}),
open_s AS (
  SELECT i.employee_id, i.office_id, i.dt_smena_start,
         {hours('i.dt_smena_start', 'l.latest_dt')} age_h
  FROM intervals i, latest l WHERE i.dt_smena_end IS NULL),
rollup AS (
  SELECT e.employee_id, coalesce(e.department_id, 0) dept_id,
         coalesce(d1.parent_department_id, 0) parent_dept_id,
         coalesce(d2.parent_department_id, 0) parent2_dept_id
  FROM dim_employee e
  LEFT JOIN dim_department d1 ON d1.department_id = coalesce(e.department_id, 0)
  LEFT JOIN dim_department d2 ON d2.department_id = coalesce(d1.parent_department_id, 0)),
long_s AS (
  SELECT o.employee_id, o.dt_smena_start, o.office_id, o.age_h diff_h,
         coalesce(r.dept_id, 0) dept_id, coalesce(r.parent_dept_id, 0) parent_dept_id,
         coalesce(r.parent2_dept_id, 0) parent2_dept_id
  FROM open_s o LEFT JOIN rollup r USING (employee_id)
  WHERE o.age_h BETWEEN 15 AND 22),
ops AS (
  SELECT o.employee_id, coalesce(p.ProdTypePart_id, 0) ProdTypePart_id, o.prodtype_id,
         count(*) qty_opers
  FROM operations o LEFT JOIN dim_prodtype p USING (prodtype_id)
  WHERE o.dt BETWEEN {t} - INTERVAL 5 DAY AND {t} AND o.employee_id IS NOT NULL
  GROUP BY o.employee_id, coalesce(p.ProdTypePart_id, 0), o.prodtype_id),
avg_d AS (
  SELECT employee_id,
         round_even(avg({hours('dt_smena_start', 'dt_smena_end')}), 0)::DOUBLE avg_smena_duration
  FROM intervals WHERE dt_smena_end IS NOT NULL GROUP BY employee_id)
"""


def long_shift_report_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""WITH {shift_ctes(as_of)}
SELECT l.employee_id, l.office_id, l.dt_smena_start, l.parent2_dept_id,
       coalesce(o.prodtype_id, 0) prodtype_id, l.diff_h, a.avg_smena_duration,
       coalesce(o.ProdTypePart_id, 0) ProdTypePart_id, coalesce(o.qty_opers, 0) qty_opers,
       TIMESTAMP '{as_of}' dt_last_load
FROM long_s l JOIN avg_d a USING (employee_id) LEFT JOIN ops o USING (employee_id)
"""


_W = shift_ctes()

SHIFT_STARTS_SQL = f"WITH {_W} SELECT * FROM starts"
SHIFT_INTERVALS_SQL = f"WITH {_W} SELECT * FROM intervals"
OPEN_SHIFTS_SQL = f"WITH {_W} SELECT * FROM open_s"
OPEN_LONG_SHIFTS_SQL = f"WITH {_W} SELECT * FROM long_s"
EMPLOYEE_DEPARTMENT_ROLLUP_SQL = f"WITH {_W} SELECT * FROM rollup"
RECENT_OPERATION_COUNTS_SQL = f"WITH {_W} SELECT * FROM ops"
AVG_SHIFT_DURATION_SQL = f"WITH {_W} SELECT * FROM avg_d"
LONG_SHIFT_REPORT_SQL = long_shift_report_sql()

EMPLOYEE_SHIFT_SUMMARY_SQL = f"""WITH {_W}
SELECT employee_id, count(*) shifts, count(*) FILTER (WHERE dt_smena_end IS NULL) open_shifts,
       coalesce(sum({hours('dt_smena_start', 'dt_smena_end')}), 0)::BIGINT closed_hours,
       max({hours('dt_smena_start', 'dt_smena_end')}) longest_h
FROM intervals GROUP BY employee_id
"""

OPERATIONS_PER_SHIFT_SQL = f"""WITH {_W}
SELECT i.employee_id, i.office_id, i.dt_smena_start, i.dt_smena_end,
       (SELECT count(*) FROM operations o WHERE o.employee_id = i.employee_id
          AND o.dt >= i.dt_smena_start AND o.dt < i.dt_smena_end) qty_opers,
       (SELECT count(DISTINCT o.item_id) FROM operations o WHERE o.employee_id = i.employee_id
          AND o.dt >= i.dt_smena_start AND o.dt < i.dt_smena_end AND o.item_id > 0) items
FROM intervals i WHERE i.dt_smena_end IS NOT NULL
"""

OPERATIONS_OUTSIDE_SHIFTS_SQL = f"""WITH {_W}
SELECT o.item_id, o.employee_id, o.prodtype_id, o.dt FROM operations o
WHERE o.dt BETWEEN TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 14 DAY AND TIMESTAMP '{DEFAULT_AS_OF}'
  AND o.employee_id IN (SELECT employee_id FROM intervals)
  AND NOT EXISTS (
    SELECT 1 FROM intervals i WHERE i.employee_id = o.employee_id
      AND o.dt >= i.dt_smena_start
      AND (CASE WHEN i.dt_smena_end IS NULL THEN o.dt <= TIMESTAMP '{DEFAULT_AS_OF}'
                ELSE o.dt < i.dt_smena_end END))
"""

SHIFT_HISTORY_SQL = f"""WITH passes AS (
  SELECT employee_id, dt, max(CASE WHEN is_in = 1 THEN 1 ELSE 0 END) entry,
         min(office_id) FILTER (WHERE is_in = 1) office_id
  FROM turnstile WHERE employee_id IS NOT NULL AND dt IS NOT NULL GROUP BY employee_id, dt),
paired AS (
  SELECT *, lag(dt) OVER w prev_dt, lag(entry) OVER w prev_entry
  FROM passes WINDOW w AS (PARTITION BY employee_id ORDER BY dt)),
runs AS (
  SELECT *, count(*) FILTER (WHERE prev_dt IS NULL OR {hours('prev_dt', 'dt')}
                             > CASE WHEN prev_entry = 1 AND entry = 0 THEN 22 ELSE 7 END)
            OVER (PARTITION BY employee_id ORDER BY dt) run
  FROM paired)
SELECT employee_id, min(dt) dt_smena_start, first(office_id ORDER BY dt) office_id,
       max(dt) last_pass_dt, last(entry ORDER BY dt) = 0 ended_by_exit,
       CASE WHEN last(entry ORDER BY dt) = 0 THEN date_diff('second', min(dt), max(dt)) END
         length_seconds
FROM runs GROUP BY employee_id, run HAVING first(entry ORDER BY dt) = 1
"""

OPERATIONS_IN_OPEN_SHIFT_SQL = f"""WITH {_W}, work AS (
  SELECT s.employee_id, s.dt_smena_start, count(*) qty_opers,
         count(DISTINCT o.item_id) FILTER (WHERE o.item_id > 0) items, max(o.dt) last_dt
  FROM (SELECT DISTINCT employee_id, dt_smena_start FROM open_s) s
  JOIN operations o ON o.employee_id = s.employee_id AND o.dt >= s.dt_smena_start
                   AND o.dt <= TIMESTAMP '{DEFAULT_AS_OF}'
  GROUP BY s.employee_id, s.dt_smena_start)
SELECT s.employee_id, s.office_id, s.dt_smena_start, coalesce(w.qty_opers, 0) qty_opers,
       coalesce(w.items, 0) items, w.last_dt
FROM open_s s LEFT JOIN work w USING (employee_id, dt_smena_start)
"""


def long_shift_alerts_sql(as_of: str, passes: str = "turnstile") -> str:
    """Alerts of one run over the passes in the table named ``passes``."""
    return f"""WITH {shift_ctes(as_of).replace("FROM turnstile", f"FROM {passes}")}
SELECT DISTINCT TIMESTAMP '{as_of}' as_of, employee_id, dt_smena_start
FROM open_s WHERE age_h BETWEEN 15 AND 22 AND employee_id IN (SELECT employee_id FROM avg_d)"""
