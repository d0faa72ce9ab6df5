-- The valid transfer logs, decoded.
SELECT address AS token_address, tx_hash, log_index, block_number,
    '0x' || topics[2][25:] AS from_address,
    '0x' || topics[3][25:] AS to_address,
    amount.unsigned AS amount_raw,
    block_hash, removed, batch_id, landed_at
FROM {{checked_logs}}
JOIN {{word_values}} AS amount ON amount.word = words[1]
WHERE event = 'transfer' AND violation IS NULL
