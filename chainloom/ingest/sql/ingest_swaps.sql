-- The swap table after one incremental load.
WITH offered AS (
    SELECT * FROM {{due_swaps}}
    ANTI JOIN {{stored_swaps}} USING (tx_hash, log_index)
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash, log_index
        ORDER BY block_number, sender, recipient,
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
