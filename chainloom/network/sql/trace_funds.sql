-- The first position at which funds from the default pool can reach each address.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT from_address, to_address, [block_number, log_index] AS position
    FROM {{stored_token_transfers}}
    WHERE amount_raw > 0 AND day >= DATE '2025-11-01'
), arrivals (address, arrival) AS (
    SELECT to_address, position FROM moves
    WHERE from_address = '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640'
    UNION
    SELECT to_address, position FROM arrivals JOIN moves ON from_address = address
    WHERE position > arrival
)
SELECT address, min(arrival)[1] AS block_number, min(arrival)[2] AS log_index
FROM arrivals
WHERE address <> '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640'
GROUP BY address
