-- The default token's distinct senders on its 30 latest days, over all chains.
SELECT day, count(DISTINCT from_address) AS daily_active_senders
FROM {{provider_token_transfers}}
WHERE block_month >= DATE '2025-10-01'
GROUP BY day
ORDER BY day DESC
LIMIT 30
