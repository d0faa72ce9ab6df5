-- The default pool's timed swaps that are not stored, one version per event.
WITH offered AS (
    SELECT * FROM {{valid_swaps}}
    JOIN {{block_times}} USING (block_number)
    ANTI JOIN {{stored_swaps}} USING (tx_hash, log_index)
    WHERE pool_address = '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640'
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash, log_index
        ORDER BY block_number, sender, recipient,
            amount0_raw, amount1_raw, sqrt_price_x96, liquidity, tick
    ) = 1
)
SELECT tx_hash, log_index, pool_address, block_number, block_time, sender, recipient,
    COLUMNS('_raw|_x96|liquidity')::VARCHAR AS "\0", tick
FROM offered
