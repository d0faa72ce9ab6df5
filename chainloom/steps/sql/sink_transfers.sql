-- The default token's timed transfers that are not stored, one version per event.
SELECT tx_hash, log_index, 'ethereum' AS blockchain, token_address, block_number, block_time,
    from_address, to_address, amount_raw::VARCHAR AS amount_raw, 6 AS amount_decimals
FROM {{valid_token_transfers}} AS landed
JOIN {{block_times}} USING (block_number)
ANTI JOIN {{stored_transfers}} USING (tx_hash, log_index)
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, log_index
    ORDER BY block_number, from_address, to_address, landed.amount_raw
) = 1
