-- Positional verdict per source row against peer '1', with window positions instead of arrays.
WITH fams AS (SELECT DISTINCT table_name, family FROM table_families),
src AS (
  SELECT s.table_name, s.row_key, s.family, s.qualifier, s.ts, s.value FROM src_cells s
  JOIN fams f ON s.table_name = f.table_name AND s.family = f.family
  WHERE s.ts IS NOT NULL AND s.value IS NOT NULL),
rep AS (
  SELECT r.table_name, r.row_key, r.family, r.qualifier, r.ts, r.value FROM rep_cells r
  JOIN fams f ON r.table_name = f.table_name AND r.family = f.family
  WHERE r.peer_id = '1' AND r.ts IS NOT NULL AND r.value IS NOT NULL),
s0 AS (SELECT * FROM src QUALIFY row_number() OVER (
         PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1),
r0 AS (SELECT * FROM rep QUALIFY row_number() OVER (
         PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1),
s AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key ORDER BY family, qualifier) AS pos,
             count(*) OVER (PARTITION BY table_name, row_key) AS n FROM s0),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key ORDER BY family, qualifier) AS pos,
             count(*) OVER (PARTITION BY table_name, row_key) AS n FROM r0),
present AS (SELECT DISTINCT table_name, row_key FROM r0)
SELECT s.table_name, s.row_key,
       CASE WHEN bool_and(coalesce(s.n = r.n AND s.ts = r.ts AND s.value = r.value, false)) THEN 'GOOD'
            WHEN bool_or(p.row_key IS NULL) THEN 'UPDATED'
            WHEN bool_or(coalesce(s.ts > r.ts, false)) THEN 'BAD'
            ELSE 'UPDATED' END AS verdict
FROM s
LEFT JOIN r ON s.table_name = r.table_name AND s.row_key = r.row_key AND s.pos = r.pos
           AND s.family = r.family AND s.qualifier = r.qualifier
LEFT JOIN present p ON s.table_name = p.table_name AND s.row_key = p.row_key
GROUP BY s.table_name, s.row_key
