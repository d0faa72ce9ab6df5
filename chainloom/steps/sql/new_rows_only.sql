-- The default token's valid transfer logs whose event is not stored.
SELECT tx_hash, log_index, block_number
FROM {{valid_token_transfers}}
ANTI JOIN {{stored_transfers}} USING (tx_hash, log_index)
