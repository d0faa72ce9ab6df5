-- Daily figures of every token from the latest version of each event, in one pass.
WITH counted AS (
    SELECT * FROM {{provider_transfers}}
    WHERE token_address IS NOT NULL AND log_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, tx_hash, log_index
        ORDER BY loaded_at DESC, block_time DESC, token_address DESC,
            from_address DESC NULLS LAST, amount_raw DESC NULLS LAST
    ) = 1
)
SELECT blockchain, token_address, day, count(*) AS transfers,
    count(DISTINCT from_address) AS senders, sum(amount_raw) AS volume_raw
FROM counted
GROUP BY ALL
