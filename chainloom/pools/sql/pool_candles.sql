-- Hourly candles of the watched pools.
WITH priced AS (
    SELECT swaps.*,
        pow(sqrt_price_x96::DOUBLE / pow(2, 96), 2) * pow(10, base.decimals - quote.decimals)
            AS price
    FROM {{stored_swaps}} AS swaps
    JOIN {{watch_list}} AS pools ON pools.address = pool_address
    JOIN {{watch_list}} AS base ON base.address = pools.token0
    JOIN {{watch_list}} AS quote ON quote.address = pools.token1
)
SELECT pool_address, to_timestamp(floor(epoch(block_time) / 3600) * 3600) AS hour_start,
    first(price ORDER BY block_number, log_index, tx_hash) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY block_number, log_index, tx_hash) AS close_price,
    count(*) AS swaps, sum(abs(amount0_raw)) AS volume0_raw
FROM priced
WHERE price IS NOT NULL
GROUP BY pool_address, hour_start
