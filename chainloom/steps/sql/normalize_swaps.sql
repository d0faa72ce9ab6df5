-- The default pool's valid, timed swap logs in the stored layout.
SELECT pool_address, tx_hash, log_index, block_number, block_time, sender, recipient,
    try_cast(COLUMNS('.*_raw|.*_x96|liquidity') AS DECIMAL(38, 0)) AS "\0", tick,
    nullif(regexp_extract(COLUMNS('.*_raw|.*_x96|liquidity'), '-?\d{39,}'), '') AS "\0_wide",
    date_trunc('month', block_time AT TIME ZONE 'UTC')::DATE AS block_month
FROM {{decode_swaps}}
JOIN {{block_times}} USING (block_number)
WHERE pool_address = '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640'
