-- The copies of rows that only one side has, within the stored blocks.
WITH ours AS (
    SELECT tx_hash, log_index, block_number, block_time, from_address, to_address, amount_raw
    FROM {{stored_token_transfers}}
    WHERE blockchain = 'ethereum'
), theirs AS (
    SELECT tx_hash, log_index, block_number, block_time, from_address, to_address, amount_raw
    FROM {{provider_token_transfers}}
    WHERE blockchain = 'ethereum'
        AND block_number >= (SELECT min(block_number) FROM ours)
        AND block_number <= (SELECT max(block_number) FROM ours)
)
SELECT 'ours' AS side, * FROM (FROM ours EXCEPT ALL FROM theirs)
UNION ALL
SELECT 'theirs', * FROM (FROM theirs EXCEPT ALL FROM ours)
