-- What every address received, sent and kept, per chain and token.
WITH complete AS (
    SELECT * FROM {{provider_transfers}}
    WHERE token_address || from_address || to_address IS NOT NULL AND amount_raw IS NOT NULL
), sides (blockchain, token_address, address, received, sent) AS (
    SELECT blockchain, token_address, to_address, amount_raw, 0 FROM complete
    UNION ALL
    SELECT blockchain, token_address, from_address, 0, amount_raw FROM complete
)
SELECT blockchain, token_address, address, sum(received) AS received_raw, sum(sent) AS sent_raw,
    sum(received - sent) AS net_raw
FROM sides
GROUP BY ALL
