WITH limits AS (SELECT DISTINCT table_name, family, max_versions, ttl_seconds FROM table_families
), versions AS (
  SELECT table_name, row_key, family, qualifier, ts, max(value) AS value, max_versions FROM src_cells JOIN limits USING (table_name, family)
  WHERE ts IS NOT NULL AND value IS NOT NULL AND (ttl_seconds IS NULL OR ts >= 1796083200000 - 1000 * ttl_seconds)
  GROUP BY table_name, row_key, family, qualifier, ts, max_versions
)
SELECT table_name, row_key, family, qualifier, ts, value FROM versions
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) <= max_versions
