-- Source rows with no valid peer '1' cell under the same table and key, with their newest-cell count.
WITH fams AS (SELECT DISTINCT table_name, family FROM table_families),
src AS (
  SELECT s.* FROM src_cells s JOIN fams f ON s.table_name = f.table_name AND s.family = f.family
  WHERE s.ts IS NOT NULL AND s.value IS NOT NULL),
rep AS (
  SELECT r.* FROM rep_cells r JOIN fams f ON r.table_name = f.table_name AND r.family = f.family
  WHERE r.peer_id = '1' AND r.ts IS NOT NULL AND r.value IS NOT NULL)
SELECT table_name, row_key, CAST(count(DISTINCT (family, qualifier)) AS INTEGER) AS n_src_cells
FROM src
WHERE NOT EXISTS (SELECT 1 FROM rep WHERE rep.table_name = src.table_name AND rep.row_key = src.row_key)
GROUP BY table_name, row_key
