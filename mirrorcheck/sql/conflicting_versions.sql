-- Valid source versions (one column, one ts) with two or more distinct values.
WITH src AS (
  SELECT DISTINCT s.table_name, s.row_key, s.family, s.qualifier, s.ts, s.value FROM src_cells s
  JOIN (SELECT DISTINCT table_name, family FROM table_families) f
    ON s.table_name = f.table_name AND s.family = f.family
  WHERE s.ts IS NOT NULL AND s.value IS NOT NULL)
SELECT table_name, row_key, family, qualifier, ts, count(*) AS n_values, max(value) AS kept_value, min(value) AS min_value
FROM src GROUP BY table_name, row_key, family, qualifier, ts HAVING count(*) >= 2
