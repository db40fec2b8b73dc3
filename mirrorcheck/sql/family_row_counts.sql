-- Per catalog family: distinct rows, distinct versions and newest cells on the source.
WITH fams AS (SELECT DISTINCT table_name, family FROM table_families),
src AS (
  SELECT DISTINCT s.table_name, s.row_key, s.family, s.qualifier, s.ts, s.value FROM src_cells s
  JOIN fams f ON s.table_name = f.table_name AND s.family = f.family
  WHERE s.ts IS NOT NULL AND s.value IS NOT NULL),
stats AS (SELECT table_name, family, count(DISTINCT row_key) AS rows, count(*) AS versions,
                 count(DISTINCT (row_key, qualifier)) AS latest
          FROM src GROUP BY table_name, family)
SELECT f.table_name, f.family, coalesce(s.rows, 0) AS rows, coalesce(s.versions, 0) AS versions,
       coalesce(s.latest, 0) AS latest
FROM fams f LEFT JOIN stats s USING (table_name, family)
