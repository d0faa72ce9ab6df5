-- The default token's raw volume on its 30 latest days.
SELECT day, sum(amount_raw) AS volume_usdc
FROM {{provider_token_transfers}}
WHERE blockchain = 'ethereum' AND block_month >= DATE '2025-10-01'
GROUP BY day
ORDER BY day DESC
LIMIT 30
