-- The distinct payments of the default token, without mints, burns and transfers to oneself.
SELECT from_address AS source, to_address AS target, max(amount_raw) > 0 AS has_value
FROM {{stored_token_transfers}}
WHERE from_address <> to_address AND '0x' || repeat('0', 40) NOT IN (from_address, to_address)
GROUP BY source, target
