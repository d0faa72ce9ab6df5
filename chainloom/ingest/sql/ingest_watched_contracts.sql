-- What one load of all watched contracts stores for each of them.
WITH events AS (
    SELECT token_address AS address, 'token' AS kind, tx_hash, log_index, block_number
    FROM {{valid_transfers}}
    UNION ALL
    SELECT pool_address, 'pool', tx_hash, log_index, block_number FROM {{valid_swaps}}
), stored AS (
    SELECT events.* FROM events
    JOIN {{watch_list}} USING (address, kind)
    JOIN {{block_times}} USING (block_number)
    WHERE kind = 'pool' OR decimals IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, tx_hash, log_index ORDER BY block_number, address
    ) = 1
)
SELECT address, kind, count(tx_hash) AS stored_rows, count(DISTINCT block_number) AS loaded_blocks,
    max(block_number) AS last_block
FROM {{watch_list}}
LEFT JOIN stored USING (address, kind)
GROUP BY address, kind
