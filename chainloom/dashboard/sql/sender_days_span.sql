-- The first and last day of each sender of the default token; null counts as one sender.
SELECT from_address AS sender, min(day) AS first_day, max(day) AS last_day
FROM {{provider_token_transfers}}
WHERE blockchain = 'ethereum'
GROUP BY sender
