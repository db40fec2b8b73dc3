-- Row count of the table each count command names; NULL for a table outside the catalog.
WITH fams AS (SELECT DISTINCT table_name, family FROM table_families),
counts AS (
  SELECT s.table_name, count(DISTINCT s.row_key) AS n FROM src_cells s
  JOIN fams f ON s.table_name = f.table_name AND s.family = f.family
  WHERE s.ts IS NOT NULL AND s.value IS NOT NULL GROUP BY s.table_name),
tables AS (SELECT DISTINCT table_name FROM table_families),
runs AS (SELECT run_id, CASE WHEN len(argv) > 0 THEN argv[len(argv)] END AS table_name
         FROM verify_runs WHERE tool = 'count')
SELECT runs.run_id, runs.table_name,
       CASE WHEN t.table_name IS NULL THEN NULL ELSE coalesce(c.n, 0) END AS row_count
FROM runs LEFT JOIN tables t ON runs.table_name = t.table_name
LEFT JOIN counts c ON runs.table_name = c.table_name
