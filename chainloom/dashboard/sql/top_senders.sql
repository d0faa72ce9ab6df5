-- The default token's 20 largest senders.
SELECT from_address AS sender, count(*) AS tx_count, sum(amount_raw) AS total_sent
FROM {{provider_token_transfers}}
WHERE blockchain = 'ethereum' AND day >= DATE '2025-11-24' AND block_month >= DATE '2025-11-01'
GROUP BY sender
ORDER BY total_sent DESC NULLS LAST, sender NULLS LAST
LIMIT 20
