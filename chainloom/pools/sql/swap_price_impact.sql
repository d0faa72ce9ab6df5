-- Each swap's change of tick and price from the previous swap of its pool.
SELECT tx_hash, log_index, pool_address,
    tick::BIGINT - lag(tick) OVER history AS tick_change,
    pow(sqrt_price_x96::DOUBLE / nullif(lag(sqrt_price_x96) OVER history, 0), 2) AS price_ratio
FROM {{stored_swaps}}
WINDOW history AS (PARTITION BY pool_address ORDER BY block_number, log_index, tx_hash)
