-- The default token's valid, timed transfer logs in the stored layout.
SELECT 'ethereum' AS blockchain, token_address, tx_hash, log_index, block_number, block_time,
    from_address, to_address, try_cast(amount_raw AS DECIMAL(38, 0)) AS amount_raw,
    6 AS amount_decimals, if(len(amount_raw) > 38, amount_raw, NULL) AS amount_raw_wide,
    date_trunc('month', block_time AT TIME ZONE 'UTC')::DATE AS block_month
FROM {{decode_transfers}}
JOIN {{block_times}} USING (block_number)
WHERE token_address = '0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48'
