WITH families AS (SELECT DISTINCT table_name, family FROM table_families
), s AS (
  SELECT table_name, row_key, family, qualifier, ts, value FROM src_cells SEMI JOIN families USING (table_name, family)
  WHERE ts IS NOT NULL AND value IS NOT NULL
), r AS (
  SELECT table_name, row_key, family, qualifier, ts, value FROM rep_cells SEMI JOIN families USING (table_name, family)
  WHERE peer_id = '1' AND ts IS NOT NULL AND value IS NOT NULL
)
SELECT *, 'source' AS side FROM (FROM s EXCEPT FROM r) UNION ALL SELECT *, 'replica' FROM (FROM r EXCEPT FROM s)
