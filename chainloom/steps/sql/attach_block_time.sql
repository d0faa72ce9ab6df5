-- Every valid transfer log of the default token with its time, if any.
SELECT tx_hash, log_index, block_number, block_time
FROM {{valid_token_transfers}}
LEFT JOIN {{block_times}} USING (block_number)
