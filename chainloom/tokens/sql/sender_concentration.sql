-- Concentration of each token's monthly volume, with the Gini coefficient from all pairs.
WITH totals AS (
    SELECT blockchain, token_address, block_month, sum(amount_raw)::DOUBLE AS total
    FROM {{provider_transfers}}
    WHERE token_address IS NOT NULL AND from_address IS NOT NULL AND amount_raw > 0
    GROUP BY blockchain, token_address, block_month, from_address
), differences AS (
    SELECT blockchain, token_address, block_month, fsum(abs(one.total - other.total)) AS spread
    FROM totals AS one
    JOIN totals AS other USING (blockchain, token_address, block_month)
    GROUP BY ALL
)
SELECT blockchain, token_address, block_month, count(*) AS senders,
    list_sum(max(total, 20)) / sum(total) AS top20_share,
    spread / (2 * count(*) * sum(total)) AS gini
FROM totals
JOIN differences USING (blockchain, token_address, block_month)
GROUP BY blockchain, token_address, block_month, spread
