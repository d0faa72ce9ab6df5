-- The default pair's daily USD volume on the default exchange.
SELECT day, sum(amount_usd) AS volume_usd
FROM {{trailing_pair_trades}}
WHERE blockchain = 'ethereum' AND project = 'uniswap'
GROUP BY day
ORDER BY day DESC
LIMIT 30
