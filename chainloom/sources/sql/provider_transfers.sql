-- The provider's transfers, with bytes as hex text.
SELECT * REPLACE (
    '0x' || lower(hex(token_address)) AS token_address,
    '0x' || lower(hex(tx_hash)) AS tx_hash,
    '0x' || lower(hex(from_address)) AS from_address,
    '0x' || lower(hex(to_address)) AS to_address
), (block_time AT TIME ZONE 'UTC')::DATE AS day
FROM token_transfers
