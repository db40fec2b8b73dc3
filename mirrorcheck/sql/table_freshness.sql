-- Newest valid ts on the source and on peer '1' per catalog table, and their difference.
WITH fams AS (SELECT DISTINCT table_name, family FROM table_families),
s AS (SELECT c.table_name, max(c.ts) AS source_max_ts FROM src_cells c
      JOIN fams f ON c.table_name = f.table_name AND c.family = f.family
      WHERE c.ts IS NOT NULL AND c.value IS NOT NULL GROUP BY c.table_name),
r AS (SELECT c.table_name, max(c.ts) AS replica_max_ts FROM rep_cells c
      JOIN fams f ON c.table_name = f.table_name AND c.family = f.family
      WHERE c.peer_id = '1' AND c.ts IS NOT NULL AND c.value IS NOT NULL GROUP BY c.table_name)
SELECT t.table_name, s.source_max_ts, r.replica_max_ts, s.source_max_ts - r.replica_max_ts AS lag_ms
FROM (SELECT DISTINCT table_name FROM table_families) t
LEFT JOIN s USING (table_name) LEFT JOIN r USING (table_name)
