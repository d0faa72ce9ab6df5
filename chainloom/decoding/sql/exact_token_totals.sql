-- Every token's exact total and largest transfer, counting each event once.
WITH events AS (
    SELECT * FROM {{valid_transfers}}
    QUALIFY row_number() OVER (
        PARTITION BY token_address, tx_hash, log_index
        ORDER BY block_number, from_address, to_address, amount_raw
    ) = 1
)
SELECT token_address, count(*) AS transfers,
    count(*) FILTER (len(amount_raw::VARCHAR) > 38) AS wide_transfers,
    max(amount_raw)::VARCHAR AS max_amount,
    sum(amount_raw)::VARCHAR AS total_amount
FROM events
GROUP BY token_address
