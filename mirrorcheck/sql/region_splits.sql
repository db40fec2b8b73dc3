WITH versions AS (
  SELECT DISTINCT table_name, row_key, family, qualifier, ts, value FROM src_cells
  SEMI JOIN table_families USING (table_name, family) WHERE ts IS NOT NULL AND value IS NOT NULL
), stored AS (SELECT table_name, row_key, count(*) AS cells FROM versions GROUP BY ALL
), placed AS (
  SELECT *, coalesce(sum(cells) OVER (PARTITION BY table_name ORDER BY row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
    sum(cells) OVER (PARTITION BY table_name) AS total
  FROM stored
)
SELECT table_name, CAST(16 * before // total AS INTEGER) AS region, min(row_key), count(*), CAST(sum(cells) AS BIGINT) FROM placed GROUP BY ALL
