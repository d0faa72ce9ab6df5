-- The transfer table after loading the fetched logs, which take the place of the landed ones.
WITH raw_logs AS (
    SELECT *, '' AS block_hash, false AS removed, response_id AS batch_id, NULL AS landed_at
    FROM {{fetch_logs}}
)
SELECT tx_hash, log_index, 'ethereum' AS blockchain, token_address, block_number, block_time,
    from_address, to_address, amount_raw::VARCHAR AS amount_raw, 6 AS amount_decimals
FROM {{valid_token_transfers}} AS fetched
JOIN {{block_times}} USING (block_number)
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, log_index
    ORDER BY block_number, from_address, to_address, fetched.amount_raw
) = 1
