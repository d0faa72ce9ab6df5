-- The transfers that survive reorganizations, one per event.
SELECT tx_hash, log_index, block_number, from_address, to_address, amount_raw::VARCHAR AS amount_raw
FROM {{standing_transfers}} AS standing
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, log_index
    ORDER BY block_number DESC, landed_at DESC, from_address, to_address, standing.amount_raw
) = 1
