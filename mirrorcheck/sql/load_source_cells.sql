-- Distinct valid source cell versions: ts and value set, family declared for the table.
SELECT DISTINCT s.table_name, s.row_key, s.family, s.qualifier, s.ts, s.value
FROM src_cells s
JOIN (SELECT DISTINCT table_name, family FROM table_families) f
  ON s.table_name = f.table_name AND s.family = f.family
WHERE s.ts IS NOT NULL AND s.value IS NOT NULL
