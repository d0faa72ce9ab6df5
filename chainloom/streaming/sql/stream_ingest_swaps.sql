-- The stored swaps, and the unseen ones of watched pools in the version that landed first.
WITH offered AS (
    SELECT * FROM {{valid_swaps}}
    JOIN {{block_times}} USING (block_number)
    ANTI JOIN {{stored_swaps}} USING (tx_hash, log_index)
    WHERE pool_address IN (SELECT address FROM {{watch_list}} WHERE kind = 'pool')
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash, log_index
        ORDER BY landed_at, block_number, pool_address, sender, recipient,
            amount0_raw, amount1_raw, sqrt_price_x96, liquidity, tick
    ) = 1
)
SELECT tx_hash, log_index, pool_address, block_number, block_time, sender, recipient,
    COLUMNS('_raw|_x96|liquidity')::VARCHAR AS "\0", tick
FROM offered
UNION ALL
SELECT tx_hash, log_index, pool_address, block_number, block_time, sender, recipient,
    COLUMNS('_raw|_x96|liquidity')::VARCHAR, tick
FROM {{stored_swaps}}
