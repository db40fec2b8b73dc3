WITH families AS (SELECT DISTINCT table_name, family FROM table_families
), s AS (
  SELECT table_name, row_key, family, qualifier, max((ts, value)) AS v FROM src_cells JOIN families USING (table_name, family)
  WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), r AS (
  SELECT table_name, row_key, family, qualifier, max((ts, value)) AS v FROM rep_cells
  WHERE peer_id = '1' AND ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), units AS (
  SELECT table_name, family, row_key[1:2] AS prefix, max(s.v[1]) // 3600000 * 3600000 AS hour,
    bool_or(r.v IS NULL OR r.v[1] < s.v[1] OR (r.v[1] = s.v[1] AND r.v[2] <> s.v[2])) AS faulty
  FROM s LEFT JOIN r USING (table_name, row_key, family, qualifier) GROUP BY table_name, row_key, family
), p AS (
  SELECT table_name, family, prefix, hour, GROUPING(family) AS f, GROUPING(prefix) AS x, GROUPING(hour) AS h,
    count(*) AS units, count(*) FILTER (faulty) AS faulty
  FROM units GROUP BY table_name, CUBE (family, prefix, hour)
)
SELECT a.table_name, a.family, a.prefix, a.hour, a.units, a.faulty, a.faulty - a.units * (t.faulty / t.units) AS excess
FROM p a JOIN p t ON t.table_name = a.table_name AND t.f + t.x + t.h = 3
WHERE a.f + a.x + a.h < 3 AND a.units >= 10 AND a.faulty >= 5 AND a.faulty * t.units >= 2 * t.faulty * a.units
  AND NOT EXISTS (
    SELECT 1 FROM p b WHERE b.table_name = a.table_name AND b.f >= a.f AND b.x >= a.x AND b.h >= a.h AND b.f + b.x + b.h > a.f + a.x + a.h
      AND (b.f = 1 OR b.family = a.family) AND (b.x = 1 OR b.prefix = a.prefix) AND (b.h = 1 OR b.hour = a.hour)
      AND a.faulty * b.units <= b.faulty * a.units)
