-- The provider's trades, with bytes as hex text.
SELECT * REPLACE (
    '0x' || lower(hex(tx_hash)) AS tx_hash,
    '0x' || lower(hex(tx_from)) AS tx_from
), (block_time AT TIME ZONE 'UTC')::DATE AS day
FROM dex_trades
