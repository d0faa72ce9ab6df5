-- The default token's valid transfers, one version per event.
SELECT token_address, tx_hash, log_index, block_number, from_address, to_address,
    amount_raw::VARCHAR AS amount_raw
FROM {{valid_token_transfers}} AS landed
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, log_index
    ORDER BY block_number, from_address, to_address, landed.amount_raw
) = 1
