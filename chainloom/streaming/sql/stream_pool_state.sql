-- Every pool's state after its last swap.
SELECT pool_address, block_number, block_time, sqrt_price_x96, liquidity, tick,
    count(*) OVER (PARTITION BY pool_address) AS swaps
FROM {{stored_swaps}}
QUALIFY row_number() OVER (
    PARTITION BY pool_address ORDER BY block_number DESC, log_index DESC, tx_hash DESC
) = 1
