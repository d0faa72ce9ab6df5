-- The stored swaps, with bytes as hex text.
SELECT * REPLACE (
    '0x' || lower(hex(pool_address)) AS pool_address,
    '0x' || lower(hex(tx_hash)) AS tx_hash,
    '0x' || lower(hex(sender)) AS sender,
    '0x' || lower(hex(recipient)) AS recipient
), (block_time AT TIME ZONE 'UTC')::DATE AS day
FROM uniswap_v3_swaps
