-- The watched contracts, with bytes as hex text.
SELECT * REPLACE (
    '0x' || lower(hex(address)) AS address,
    '0x' || lower(hex(token0)) AS token0,
    '0x' || lower(hex(token1)) AS token1
)
FROM watched_contracts
