"""DuckDB statements of what the data-quality queries return, used to test them."""

DIMENSION_MISSES_SQL = """
WITH refs AS (
  SELECT 'dim_place' dictionary, mx AS key FROM item_places WHERE mx IS NOT NULL AND mx <> 0
  UNION ALL SELECT 'dim_employee', employee_id FROM operations
    WHERE employee_id IS NOT NULL AND employee_id <> 0
  UNION ALL SELECT 'dim_employee', employee_id FROM turnstile
    WHERE employee_id IS NOT NULL AND employee_id <> 0
  UNION ALL SELECT 'dim_prodtype', prodtype_id FROM operations WHERE prodtype_id IS NOT NULL
  UNION ALL SELECT 'dim_department', department_id FROM dim_employee
    WHERE department_id IS NOT NULL AND department_id <> 0
  UNION ALL SELECT 'dim_department', parent_department_id FROM dim_department
    WHERE parent_department_id IS NOT NULL AND parent_department_id <> 0)
SELECT dictionary, key, count(*) refs FROM refs r
WHERE NOT (
  (dictionary = 'dim_place' AND key IN (SELECT mx FROM dim_place))
  OR (dictionary = 'dim_employee' AND key IN (SELECT employee_id FROM dim_employee))
  OR (dictionary = 'dim_prodtype' AND key IN (SELECT prodtype_id FROM dim_prodtype))
  OR (dictionary = 'dim_department' AND key IN (SELECT department_id FROM dim_department)))
GROUP BY dictionary, key
"""

DUPLICATE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' table_name, (SELECT count(*) FROM {t}) \"rows\", "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) repeated"
    for t in ["order_log", "item_places", "item_states", "operations", "turnstile"])

STATE_CODE_ANOMALIES_SQL = r"""
WITH c AS (SELECT state_id, count(*) "rows" FROM item_states GROUP BY state_id),
k AS (
  SELECT state_id, "rows",
    CASE WHEN state_id IS NULL THEN 'null'
         WHEN regexp_matches(state_id, '[^\x00-\x7F]') THEN 'non_ascii'
         WHEN length(state_id) > 8 THEN 'long'
         WHEN regexp_replace(state_id, '^\s+|\s+$', '', 'g') <> state_id THEN 'whitespace'
         WHEN upper(state_id) <> state_id THEN 'case'
         WHEN NOT regexp_matches(state_id, '^[A-Z]{1,8}$') THEN 'other' END kind,
    upper(regexp_replace(state_id, '^\s+|\s+$', '', 'g')) normalized
  FROM c)
SELECT state_id, kind, normalized, "rows" FROM k WHERE kind IS NOT NULL
"""
