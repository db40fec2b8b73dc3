-- Newest version per column of every source row: greatest ts, then greatest value.
WITH src AS (
  SELECT s.* FROM src_cells s
  JOIN (SELECT DISTINCT table_name, family FROM table_families) f
    ON s.table_name = f.table_name AND s.family = f.family
  WHERE s.ts IS NOT NULL AND s.value IS NOT NULL)
SELECT table_name, row_key, family, qualifier, ts, value FROM src
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1
