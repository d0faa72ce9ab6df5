-- The transfer table after one incremental load.
WITH candidates AS (
    SELECT * REPLACE (amount_raw::VARCHAR::BIGNUM AS amount_raw), false AS is_new
    FROM {{stored_transfers}}
    UNION ALL BY NAME
    SELECT *, 'ethereum' AS blockchain, 6 AS amount_decimals, true AS is_new
    FROM {{due_transfers}}
)
SELECT tx_hash, log_index, blockchain, token_address, block_number, block_time,
    from_address, to_address, amount_raw::VARCHAR AS amount_raw, amount_decimals
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, log_index
    ORDER BY is_new, block_number, from_address, to_address, candidates.amount_raw
) = 1
