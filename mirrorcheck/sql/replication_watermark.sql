WITH newest AS (
  SELECT table_name, row_key, family, qualifier, max((ts, value)) AS v FROM src_cells SEMI JOIN table_families USING (table_name, family)
  WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT n.table_name, n.v[1] AS ts, NOT EXISTS (
    FROM rep_cells r WHERE r.peer_id = '1' AND r.table_name = n.table_name AND r.row_key = n.row_key AND r.family = n.family
      AND r.qualifier = n.qualifier AND r.ts = n.v[1] AND r.value = n.v[2]) AS missing
  FROM newest n
)
SELECT table_name, count(*) FILTER (missing), min(ts) FILTER (missing) FROM marked GROUP BY table_name
