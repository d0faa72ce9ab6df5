-- The inserts, updates and deletes that bring the store in line with the provider.
WITH ours AS (
    SELECT tx_hash, log_index, block_number, block_time, from_address, to_address, amount_raw
    FROM {{stored_token_transfers}}
    WHERE blockchain = 'ethereum'
), theirs AS (
    SELECT * FROM {{provider_token_transfers}} WHERE blockchain = 'ethereum'
), versions AS (
    SELECT tx_hash, log_index, block_number, block_time, from_address, to_address, amount_raw
    FROM theirs
    WHERE log_index IS NOT NULL AND amount_raw IS NOT NULL
        AND from_address IS NOT NULL AND to_address IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash, log_index
        ORDER BY (loaded_at, block_number, block_time, from_address, to_address, amount_raw) DESC
    ) = 1
), changes AS (
    SELECT 'insert' AS action, * FROM versions
    ANTI JOIN {{stored_transfers}} USING (tx_hash, log_index)
    WHERE block_number >= (SELECT min(block_number) FROM ours)
        AND block_number <= (SELECT max(block_number) FROM ours)
    UNION ALL
    SELECT 'update', * FROM (FROM versions EXCEPT FROM ours)
    SEMI JOIN ours USING (tx_hash, log_index)
    UNION ALL
    SELECT 'delete', * FROM ours ANTI JOIN theirs USING (tx_hash, log_index)
)
SELECT tx_hash, log_index, action, block_number, block_time, from_address, to_address, amount_raw
FROM changes
