-- Each day's 20 largest traders of the default pair on the default exchange.
WITH totals AS (
    SELECT day, tx_from, count(*) AS tx_count, sum(amount_usd) AS volume_usd
    FROM {{provider_trades}}
    WHERE blockchain = 'ethereum' AND project = 'uniswap' AND tx_from IS NOT NULL
        AND token_pair IN ('USDC-WETH', 'WETH-USDC')
    GROUP BY day, tx_from
)
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC NULLS LAST, tx_from)::INTEGER
        AS place,
    tx_from, name, tx_count, volume_usd
FROM totals
LEFT JOIN {{lowest_names}} ON address = tx_from
QUALIFY place <= 20
