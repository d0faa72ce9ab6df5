-- The default token's transfer logs whose sighting was never withdrawn.
SELECT * FROM {{valid_token_transfers}}
WHERE block_hash IS NOT NULL
QUALIFY NOT bool_or(removed IS TRUE) OVER (PARTITION BY block_hash, tx_hash, log_index)
