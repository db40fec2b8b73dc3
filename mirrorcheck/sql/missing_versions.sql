-- Per source table: distinct valid versions, those without an identical peer '1' version, and their rows.
WITH fams AS (SELECT DISTINCT table_name, family FROM table_families),
src AS (SELECT DISTINCT c.table_name, c.row_key, c.family, c.qualifier, c.ts, c.value FROM src_cells c
        JOIN fams f ON c.table_name = f.table_name AND c.family = f.family
        WHERE c.ts IS NOT NULL AND c.value IS NOT NULL),
rep AS (SELECT DISTINCT c.table_name, c.row_key, c.family, c.qualifier, c.ts, c.value FROM rep_cells c
        JOIN fams f ON c.table_name = f.table_name AND c.family = f.family
        WHERE c.peer_id = '1' AND c.ts IS NOT NULL AND c.value IS NOT NULL),
marked AS (SELECT s.*, r.ts IS NULL AS missing FROM src s
           LEFT JOIN rep r USING (table_name, row_key, family, qualifier, ts, value))
SELECT table_name, count(*) AS versions, count(*) FILTER (WHERE missing) AS missing,
       count(DISTINCT row_key) FILTER (WHERE missing) AS rows
FROM marked GROUP BY table_name
