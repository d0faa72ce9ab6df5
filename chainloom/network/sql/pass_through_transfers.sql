-- Each forwarded transfer with the first transfer that forwards it, from all pairs.
WITH moves AS (
    SELECT * FROM {{stored_token_transfers}} WHERE amount_raw > 0 AND from_address <> to_address
)
SELECT incoming.tx_hash, incoming.log_index, incoming.to_address AS address,
    outgoing.tx_hash AS out_tx_hash, outgoing.log_index AS out_log_index,
    outgoing.to_address AS next_address
FROM moves AS incoming
JOIN moves AS outgoing ON outgoing.from_address = incoming.to_address
WHERE outgoing.tx_hash <> incoming.tx_hash
    AND (outgoing.block_number, outgoing.log_index) > (incoming.block_number, incoming.log_index)
    AND outgoing.block_time BETWEEN incoming.block_time AND incoming.block_time + INTERVAL 24 HOUR
    AND outgoing.amount_raw <= incoming.amount_raw
    AND outgoing.amount_raw * 100 >= incoming.amount_raw * 99
QUALIFY row_number() OVER (
    PARTITION BY incoming.tx_hash, incoming.log_index
    ORDER BY outgoing.block_number, outgoing.log_index, outgoing.tx_hash
) = 1
