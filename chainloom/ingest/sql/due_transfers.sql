-- The default token's timed transfer logs from the resume point on.
SELECT * FROM {{valid_token_transfers}}
JOIN {{block_times}} USING (block_number)
WHERE block_number >= (
    SELECT coalesce(max(block_number), 0) FROM block_load WHERE load_table = 'erc20_transfers'
)
