-- Every valid swap log, with its wide numbers as digits.
SELECT pool_address, tx_hash, log_index, block_number, sender, recipient,
    amount0_raw::VARCHAR AS amount0_raw, amount1_raw::VARCHAR AS amount1_raw,
    sqrt_price_x96::VARCHAR AS sqrt_price_x96, liquidity::VARCHAR AS liquidity, tick
FROM {{valid_swaps}}
