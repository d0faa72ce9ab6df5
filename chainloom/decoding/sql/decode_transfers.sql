-- Every valid transfer log, with its amount as digits.
SELECT token_address, tx_hash, log_index, block_number, from_address, to_address,
    amount_raw::VARCHAR AS amount_raw
FROM {{valid_transfers}}
