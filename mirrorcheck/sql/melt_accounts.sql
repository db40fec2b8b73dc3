-- The source account table as cells: one per non-NULL value column of each versioned row.
WITH a AS (SELECT account_id AS row_key, epoch_us(updated_at) // 1000 AS ts, * FROM account_src
           WHERE updated_at IS NOT NULL),
cells AS (
  SELECT row_key, 'status' AS qualifier, ts, status AS value FROM a
  UNION ALL SELECT row_key, 'email', ts, email FROM a
  UNION ALL SELECT row_key, 'display_name', ts, display_name FROM a
  UNION ALL SELECT row_key, 'tier', ts, tier FROM a
  UNION ALL SELECT row_key, 'balance_cents', ts, CAST(balance_cents AS VARCHAR) FROM a
  UNION ALL SELECT row_key, 'credit_limit_cents', ts, CAST(credit_limit_cents AS VARCHAR) FROM a
  UNION ALL SELECT row_key, 'country', ts, country FROM a
  UNION ALL SELECT row_key, 'note', ts, note FROM a)
SELECT DISTINCT row_key, 'a' AS family, qualifier, ts, value FROM cells WHERE value IS NOT NULL
