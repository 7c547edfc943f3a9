"""DuckDB statements of what the storage-place queries return, used to test them."""

_LAST_PLACE = """
SELECT item_id, mx FROM (
  SELECT item_id, mx, row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, mx DESC) rn
  FROM item_places WHERE isdeleted = 0 AND mx <> 0) WHERE rn = 1
"""

PLACE_OCCUPANCY_SQL = f"""
SELECT l.mx, coalesce(d.mx_type_id, 0) mx_type_id, count(*) items
FROM ({_LAST_PLACE}) l LEFT JOIN dim_place d USING (mx)
WHERE l.item_id > 0 GROUP BY l.mx, coalesce(d.mx_type_id, 0)
"""

PLACE_TYPE_ITEM_COUNTS_SQL = f"""
SELECT coalesce(d.mx_type_id, 0) mx_type_id, count(*) items, count(DISTINCT l.mx) places
FROM ({_LAST_PLACE}) l LEFT JOIN dim_place d USING (mx)
WHERE l.item_id > 0 GROUP BY 1
"""

ITEM_MOVES_PER_DAY_SQL = """
SELECT p.dt::DATE AS day, coalesce(d.mx_type_id, 0) mx_type_id, count(*) moves,
       count(DISTINCT p.item_id) items
FROM item_places p LEFT JOIN dim_place d USING (mx)
WHERE p.isdeleted = 0 AND p.mx <> 0 GROUP BY 1, 2
"""

ITEM_PLACE_AT_OPERATION_SQL = """
WITH mv AS (SELECT item_id, dt, max(mx) mx FROM item_places
            WHERE isdeleted = 0 AND mx <> 0 GROUP BY item_id, dt),
o AS (SELECT o.item_id, o.employee_id, o.prodtype_id, o.dt,
             (SELECT max(m.dt) FROM mv m WHERE m.item_id = o.item_id AND m.dt < o.dt) place_dt
      FROM operations o WHERE o.item_id > 0)
SELECT o.item_id, o.employee_id, o.prodtype_id, o.dt, mv.mx, o.place_dt
FROM o LEFT JOIN mv ON mv.item_id = o.item_id AND mv.dt = o.place_dt
"""

ITEM_STATE_AT_OPERATION_SQL = """
WITH sv AS (SELECT item_id, dt, max(state_id) state_id FROM item_states
            WHERE state_id IS NOT NULL GROUP BY item_id, dt),
o AS (SELECT o.item_id, o.employee_id, o.prodtype_id, o.dt,
             (SELECT max(s.dt) FROM sv s WHERE s.item_id = o.item_id AND s.dt < o.dt) state_dt
      FROM operations o WHERE o.item_id > 0)
SELECT o.item_id, o.employee_id, o.prodtype_id, o.dt, sv.state_id, o.state_dt
FROM o LEFT JOIN sv ON sv.item_id = o.item_id AND sv.dt = o.state_dt
"""

#: All columns but exit_seconds, which is the solution of a system of equations.
STORAGE_MOVES_SQL = """
WITH m AS (SELECT item_id, dt, max(mx) mx FROM item_places
           WHERE isdeleted = 0 AND item_id > 0 GROUP BY item_id, dt),
arrivals AS (SELECT * FROM m QUALIFY mx IS DISTINCT FROM lag(mx) OVER (PARTITION BY item_id ORDER BY dt)),
stays AS (SELECT *, lead(mx) OVER w next_mx, lead(dt) OVER w next_dt FROM arrivals
          WINDOW w AS (PARTITION BY item_id ORDER BY dt)),
typed AS (
  SELECT coalesce(a.mx_type_id, 0) from_type, date_diff('second', dt, next_dt) stay,
         CASE WHEN next_mx <> 0 THEN coalesce(b.mx_type_id, 0) END to_type
  FROM stays s LEFT JOIN dim_place a ON a.mx = s.mx LEFT JOIN dim_place b ON b.mx = s.next_mx
  WHERE s.mx <> 0 AND next_mx IS NOT NULL)
SELECT from_type, to_type, count(*) moves, avg(stay) mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) share
FROM typed GROUP BY from_type, to_type
"""

STORAGE_FIFO_BREAKS_SQL = """
WITH m AS (SELECT item_id, dt, max(mx) mx FROM item_places
           WHERE isdeleted = 0 AND item_id > 0 GROUP BY item_id, dt),
arrivals AS (SELECT * FROM m QUALIFY mx IS DISTINCT FROM lag(mx) OVER (PARTITION BY item_id ORDER BY dt)),
stays AS (SELECT item_id, mx, dt, lead(dt) OVER (PARTITION BY item_id ORDER BY dt) until FROM arrivals),
counted AS (
  SELECT s.mx, s.until, (SELECT count(*) FROM stays o
                         WHERE o.mx = s.mx AND o.dt < s.dt AND s.until IS NOT NULL
                           AND (o.until IS NULL OR o.until > s.until)) breaks
  FROM stays s WHERE s.mx <> 0)
SELECT mx, count(*) stays, count(until) departures, count(*) FILTER (WHERE breaks > 0) early_departures,
       sum(breaks)::BIGINT breaks
FROM counted GROUP BY mx
"""
