-- Dump rows occurring at least twice (NULL equals NULL), with their number of copies.
SELECT table_name, row_key, family, qualifier, ts, value, count(*) AS copies
FROM src_cells
GROUP BY table_name, row_key, family, qualifier, ts, value
HAVING count(*) >= 2
