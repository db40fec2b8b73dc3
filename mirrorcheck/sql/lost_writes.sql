WITH families AS (SELECT DISTINCT table_name, family FROM table_families WHERE replicated
), writes AS (
  SELECT DISTINCT table_name, row_key, family, qualifier, ts FROM src_cells JOIN families USING (table_name, family)
  WHERE value IS NOT NULL AND ts <= 1796061600000
), replica AS (
  SELECT table_name, row_key, family, qualifier, max(ts) AS replica_ts FROM rep_cells
  WHERE peer_id = '1' AND value IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT table_name, row_key, family, qualifier, ts, replica_ts FROM writes LEFT JOIN replica USING (table_name, row_key, family, qualifier)
WHERE replica_ts IS NULL OR replica_ts < ts
