-- Distinct valid peer '1' versions written at or after 2026-12-01 00:00 UTC, per catalog table.
WITH fams AS (SELECT DISTINCT table_name, family FROM table_families),
late AS (
  SELECT DISTINCT r.table_name, r.row_key, r.family, r.qualifier, r.ts, r.value FROM rep_cells r
  JOIN fams f ON r.table_name = f.table_name AND r.family = f.family
  WHERE r.peer_id = '1' AND r.ts IS NOT NULL AND r.value IS NOT NULL AND r.ts >= 1796083200000),
stats AS (SELECT table_name, count(*) AS cells, count(DISTINCT row_key) AS rows, max(ts) AS max_ts
          FROM late GROUP BY table_name)
SELECT t.table_name, coalesce(s.cells, 0) AS cells, coalesce(s.rows, 0) AS rows, s.max_ts
FROM (SELECT DISTINCT table_name FROM table_families) t LEFT JOIN stats s USING (table_name)
