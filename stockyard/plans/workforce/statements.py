"""DuckDB statements of what the workforce queries return, used to test them.

Written independently of the Spark plans: correlated subqueries for the
previous and next pass, ranking windows for latest rows and top lists, and a
recursive CTE for the department tree.
"""

DEFAULT_AS_OF = "2026-11-25 14:18:00"

TURNSTILE_PREVIOUS_EVENT_SQL = """
WITH secs AS (SELECT employee_id, dt, max(is_in) is_in FROM turnstile GROUP BY employee_id, dt)
SELECT t.employee_id, t.office_id, t.dt, t.is_in,
       p.dt prev_dt, p.is_in::INTEGER prev_is_in
FROM turnstile t LEFT JOIN secs p ON p.employee_id = t.employee_id
 AND p.dt = (SELECT max(s.dt) FROM secs s WHERE s.employee_id = t.employee_id AND s.dt < t.dt)
"""

_NEXT = """
WITH secs AS (SELECT employee_id, dt, bool_or(is_in = 0) has_exit
              FROM turnstile GROUP BY employee_id, dt),
nx AS (
  SELECT t.employee_id, t.office_id, t.dt,
         (SELECT min(s.dt) FROM secs s WHERE s.employee_id = t.employee_id AND s.dt > t.dt) next_dt
  FROM turnstile t WHERE t.is_in = 1)
SELECT nx.employee_id, nx.office_id, nx.dt, nx.next_dt, s.has_exit next_has_exit
FROM nx LEFT JOIN secs s ON s.employee_id = nx.employee_id AND s.dt = nx.next_dt
"""

TURNSTILE_NEXT_EVENT_SQL = _NEXT

UNPAIRED_ENTRIES_SQL = f"""
SELECT employee_id, office_id, dt, next_dt FROM ({_NEXT})
WHERE next_dt IS NULL OR NOT next_has_exit
"""

EMPLOYEE_LAST_EVENT_SQL = """
SELECT employee_id, last_dt, last_is_in, last_office_id, passes FROM (
  SELECT employee_id, dt last_dt, is_in::INTEGER last_is_in, office_id last_office_id,
         count(*) OVER (PARTITION BY employee_id) passes,
         row_number() OVER (PARTITION BY employee_id
                            ORDER BY dt DESC, is_in DESC, office_id DESC NULLS LAST) rn
  FROM turnstile) WHERE rn = 1
"""

EMPLOYEE_DAILY_PRESENCE_SQL = """
SELECT employee_id, dt::DATE AS day,
       min(dt) FILTER (WHERE is_in = 1) first_in, max(dt) FILTER (WHERE is_in = 0) last_out,
       count(*) passes, count(DISTINCT office_id) offices
FROM turnstile GROUP BY employee_id, dt::DATE
"""

OFFICE_HOURLY_TRAFFIC_SQL = """
SELECT office_id, date_trunc('hour', dt) AS hour, count(DISTINCT employee_id) employees,
       count(*) FILTER (WHERE is_in = 1) entries, count(*) FILTER (WHERE is_in = 0) exits
FROM turnstile GROUP BY office_id, date_trunc('hour', dt)
"""

DUPLICATE_SWIPES_SQL = """
WITH g AS (SELECT employee_id, is_in, dt, count(*) passes FROM turnstile
           GROUP BY employee_id, is_in, dt),
p AS (SELECT *, lag(dt) OVER (PARTITION BY employee_id, is_in ORDER BY dt) prev_dt FROM g)
SELECT employee_id, is_in, dt, passes,
       CASE WHEN date_diff('second', prev_dt, dt) BETWEEN 1 AND 5
            THEN date_diff('second', prev_dt, dt) END::BIGINT gap_seconds
FROM p WHERE passes >= 2 OR date_diff('second', prev_dt, dt) BETWEEN 1 AND 5
"""

EMPLOYEE_LAST_OPERATION_SQL = """
SELECT employee_id, last_dt, prodtype_id, item_id, operations FROM (
  SELECT employee_id, dt last_dt, prodtype_id, item_id,
         count(*) OVER (PARTITION BY employee_id) operations,
         row_number() OVER (PARTITION BY employee_id
                            ORDER BY dt DESC, prodtype_id DESC, item_id DESC) rn
  FROM operations WHERE employee_id IS NOT NULL) WHERE rn = 1
"""

TOP_EMPLOYEES_BY_OPERATIONS_SQL = f"""
WITH c AS (
  SELECT coalesce(p.ProdTypePart_id, 0) ProdTypePart_id, o.employee_id, count(*) qty_opers
  FROM operations o LEFT JOIN dim_prodtype p USING (prodtype_id)
  WHERE o.dt BETWEEN TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 5 DAY AND TIMESTAMP '{DEFAULT_AS_OF}'
    AND o.employee_id IS NOT NULL AND o.employee_id <> 0
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ProdTypePart_id
                                   ORDER BY qty_opers DESC, employee_id) rank FROM c)
SELECT ProdTypePart_id, rank::INTEGER rank, employee_id, qty_opers FROM r WHERE rank <= 10
"""

OPERATION_TYPE_MIX_SQL = """
SELECT o.dt::DATE AS day, coalesce(p.ProdTypePart_id, 0) ProdTypePart_id, count(*) operations,
       count(DISTINCT o.employee_id) employees,
       count(DISTINCT o.item_id) FILTER (WHERE o.item_id > 0) items
FROM operations o LEFT JOIN dim_prodtype p USING (prodtype_id) GROUP BY 1, 2
"""

ITEMS_HANDLED_PER_EMPLOYEE_DAY_SQL = """
SELECT employee_id, dt::DATE AS day, count(*) operations,
       count(DISTINCT item_id) FILTER (WHERE item_id > 0) items
FROM operations WHERE employee_id IS NOT NULL AND employee_id <> 0 GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT 'operations' table_name, dt, load_dt FROM operations
           UNION ALL SELECT 'turnstile', dt, load_dt FROM turnstile)
SELECT table_name, dt::DATE AS day, count(*) "rows",
       count(*) FILTER (WHERE date_diff('second', dt, load_dt) > 3600) late_rows,
       max(date_diff('second', dt, load_dt)) max_delay_seconds
FROM r GROUP BY 1, 2
"""

OPERATION_TYPE_SEQUENCE_SQL = """
SELECT item_id, list(prodtype_id ORDER BY dt, prodtype_id) prodtypes, min(dt) first_dt,
       max(dt) last_dt
FROM operations WHERE item_id > 0 GROUP BY item_id
"""

DEPARTMENT_ANCESTRY_SQL = """
WITH RECURSIVE walk(department_id, cur, depth, path) AS (
  SELECT department_id, department_id, 0, [department_id] FROM dim_department
  UNION ALL
  SELECT w.department_id, d.parent_department_id, w.depth + 1,
         list_append(w.path, d.parent_department_id)
  FROM walk w JOIN dim_department d ON d.department_id = w.cur
  WHERE d.parent_department_id IS NOT NULL AND d.parent_department_id <> 0
    AND NOT list_contains(w.path, d.parent_department_id))
SELECT department_id, cur ancestor_id, depth::INTEGER depth FROM walk WHERE depth > 0
"""

DEPARTMENT_HEADCOUNT_ROLLUP_SQL = f"""
WITH anc AS ({DEPARTMENT_ANCESTRY_SQL}),
direct AS (
  SELECT d.department_id, (SELECT count(*) FROM dim_employee e
                           WHERE e.department_id = d.department_id) direct
  FROM dim_department d)
SELECT d.department_id, d.direct,
       (d.direct + coalesce((SELECT sum(x.direct) FROM anc a JOIN direct x
                             ON x.department_id = a.department_id
                             WHERE a.ancestor_id = d.department_id), 0))::BIGINT total
FROM direct d
"""

#: Every second with an entry, with the employee's next pass found by a correlated minimum.
_ENTRIES = """
entries AS (
  SELECT employee_id, dt, min(office_id) office_id,
         (SELECT min(n.dt) FROM turnstile n WHERE n.employee_id = t.employee_id AND n.dt > t.dt) next_dt
  FROM turnstile t WHERE is_in = 1 GROUP BY employee_id, dt)"""

EMPLOYEE_TIMESHEET_SQL = f"""
WITH {_ENTRIES},
stays AS (SELECT * FROM entries e WHERE date_diff('hour', dt, next_dt) <= 22 AND EXISTS (
  SELECT 1 FROM turnstile x WHERE x.employee_id = e.employee_id AND x.dt = e.next_dt AND x.is_in = 0)),
split AS (SELECT employee_id, dt, next_dt, unnest([dt::DATE, dt::DATE + 1])::DATE AS "day" FROM stays),
cut AS (SELECT employee_id, "day", date_diff('second', greatest(dt, "day"::TIMESTAMP),
                                           least(next_dt, ("day" + 1)::TIMESTAMP)) inside FROM split)
SELECT employee_id, "day", sum(inside)::BIGINT inside_seconds, count(*) stays
FROM cut WHERE inside > 0 GROUP BY employee_id, "day"
"""

OFFICE_OCCUPANCY_HOURLY_SQL = f"""
WITH {_ENTRIES},
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(dt)), max(dt), INTERVAL 1 HOUR)) "hour"
          FROM turnstile)
SELECT "hour", office_id, count(*) people
FROM hours JOIN entries ON dt <= "hour" AND "hour" <= dt + INTERVAL 22 HOUR
                       AND (next_dt IS NULL OR next_dt > "hour")
GROUP BY "hour", office_id
"""

OPERATIONS_MONTH_TO_DATE_SQL = """
WITH marked AS (
  SELECT prodtype_id, dt BETWEEN '2026-10-01 00:00:00' AND '2026-10-31 14:18:00' this,
         dt BETWEEN '2026-09-01 00:00:00' AND '2026-09-30 14:18:00' before FROM operations),
counted AS (
  SELECT coalesce(ProdTypePart_id, 0) ProdTypePart_id, count(*) FILTER (this) qty_opers,
         count(*) FILTER (before) prev_qty_opers
  FROM marked LEFT JOIN dim_prodtype USING (prodtype_id) WHERE this OR before GROUP BY 1)
SELECT *, CASE WHEN prev_qty_opers > 0 THEN qty_opers / prev_qty_opers - 1 END growth FROM counted
"""

DEPARTMENT_PRODUCTIVITY_SQL = f"""
WITH sheet AS ({EMPLOYEE_TIMESHEET_SQL}),
parts AS (
  SELECT "day", employee_id, inside_seconds, 0 ops FROM sheet
  UNION ALL SELECT dt::DATE, employee_id, 0, 1 FROM operations)
SELECT "day", coalesce(e.department_id, 0) dept_id,
       count(DISTINCT p.employee_id) FILTER (p.employee_id <> 0) employees,
       sum(inside_seconds)::BIGINT inside_seconds, sum(ops)::BIGINT operations,
       sum(ops) * 3600 / nullif(sum(inside_seconds), 0) ops_per_hour
FROM parts p LEFT JOIN dim_employee e USING (employee_id) GROUP BY 1, 2
"""

OFFICE_WORKLOAD_HOURLY_SQL = """
WITH passes AS (SELECT employee_id, dt, max(is_in) is_in, min(office_id) FILTER (WHERE is_in = 1) office_id
                FROM turnstile GROUP BY employee_id, dt),
placed AS (
  SELECT o.dt, o.employee_id,
         CASE WHEN p.is_in = 1 AND floor(epoch(o.dt) / 3600) - floor(epoch(p.dt) / 3600) <= 22
              THEN p.office_id END office_id
  FROM operations o ASOF LEFT JOIN passes p ON o.employee_id = p.employee_id AND o.dt >= p.dt)
SELECT date_trunc('hour', dt) AS hour, office_id, count(*) operations,
       count(DISTINCT employee_id) FILTER (WHERE employee_id <> 0) employees
FROM placed GROUP BY ALL
"""
