-- Each address's change and balance of the default token on its active days.
WITH sides (address, day, change) AS (
    SELECT to_address, day, amount_raw FROM {{stored_token_transfers}}
    UNION ALL
    SELECT from_address, day, -amount_raw FROM {{stored_token_transfers}}
)
SELECT address, day, sum(change) AS net_change,
    sum(sum(change)) OVER (PARTITION BY address ORDER BY day) AS balance
FROM sides
GROUP BY address, day
