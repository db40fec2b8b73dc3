-- Account rows on either side without a version time, each occurrence kept.
SELECT 'source' AS side, account_id, balance_cents, 'NULL_UPDATED_AT' AS problem FROM account_src WHERE updated_at IS NULL
UNION ALL
SELECT 'replica', account_id, balance_cents, 'NULL_UPDATED_AT' FROM account_rep WHERE updated_at IS NULL
