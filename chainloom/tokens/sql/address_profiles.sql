-- One activity profile per address of the default chain.
WITH complete AS (
    SELECT * FROM {{provider_transfers}}
    WHERE blockchain = 'ethereum' AND from_address IS NOT NULL AND to_address IS NOT NULL
), sides AS (
    SELECT from_address AS address, to_address AS other, true AS sends, * FROM complete
    UNION ALL
    SELECT to_address, from_address, false, * FROM complete
)
SELECT address, count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received,
    count(DISTINCT other) FILTER (other <> address) AS counterparties,
    count(DISTINCT token_address) AS tokens, count(DISTINCT day) AS active_days,
    min(block_time) AS first_time, max(block_time) AS last_time
FROM sides
GROUP BY address
