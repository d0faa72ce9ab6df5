-- Per token, the gain of each transaction that trades in a circle.
WITH legs AS (
    SELECT tx_hash, pool_address,
        unnest([token0, token1]) AS token_address, unnest([amount0_raw, amount1_raw]) AS amount
    FROM {{stored_swaps}}
    JOIN {{watch_list}} ON address = pool_address
    WHERE token0 IS NOT NULL AND token1 IS NOT NULL
), routes AS (
    SELECT tx_hash, count(DISTINCT pool_address) AS pools FROM legs GROUP BY tx_hash
)
SELECT tx_hash, token_address, pools, -sum(amount) AS gain_raw
FROM legs
JOIN routes USING (tx_hash)
WHERE pools >= 2
GROUP BY tx_hash, token_address, pools
QUALIFY bool_and(min(amount) < 0 AND max(amount) > 0) OVER (PARTITION BY tx_hash)
