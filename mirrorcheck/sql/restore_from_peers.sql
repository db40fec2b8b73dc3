WITH limits AS (SELECT DISTINCT table_name, family, max_versions, ttl_seconds FROM table_families
), held AS (
  SELECT * FROM rep_cells_later WHERE peer_id = '1' UNION ALL BY NAME SELECT * FROM rep_cells WHERE peer_id <> '1'
), counted AS (
  SELECT table_name, row_key, family, qualifier, ts, value, max_versions, count(DISTINCT peer_id) AS holders
  FROM held SEMI JOIN peers USING (peer_id) JOIN limits USING (table_name, family)
  WHERE ts IS NOT NULL AND value IS NOT NULL AND (ttl_seconds IS NULL OR ts >= 1796126400000 - 1000 * ttl_seconds)
  GROUP BY ALL
), versions AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, ts ORDER BY value DESC) = 1
)
SELECT table_name, row_key, family, qualifier, ts, value, holders FROM versions
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) <= max_versions
