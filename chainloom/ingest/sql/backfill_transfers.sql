-- The unseen transfers from below the resume point.
WITH late AS (
    SELECT transfers.*, coalesce(headers.block_time, block_cache.block_time) AS block_time
    FROM {{valid_token_transfers}} AS transfers
    LEFT JOIN {{block_times}} AS headers USING (block_number)
    LEFT JOIN block_cache USING (block_number)
    WHERE block_number < (
        SELECT max(block_number) FROM block_load WHERE load_table = 'erc20_transfers'
    )
)
SELECT tx_hash, log_index, 'ethereum' AS blockchain, token_address, block_number, block_time,
    from_address, to_address, amount_raw::VARCHAR AS amount_raw, 6 AS amount_decimals
FROM late
ANTI JOIN {{stored_transfers}} USING (tx_hash, log_index)
WHERE block_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, log_index ORDER BY block_number, from_address, to_address, late.amount_raw
) = 1
