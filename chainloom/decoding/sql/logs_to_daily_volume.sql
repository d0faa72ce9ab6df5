-- The default token's volume on its 30 latest days, counting each timed event once.
WITH events AS (
    SELECT (block_time AT TIME ZONE 'UTC')::DATE AS day, amount_raw
    FROM {{valid_token_transfers}}
    JOIN {{block_times}} USING (block_number)
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash, log_index ORDER BY block_number, from_address, to_address, amount_raw
    ) = 1
)
SELECT day, sum(amount_raw)::VARCHAR::DECIMAL(38, 0) AS volume_usdc
FROM events
WHERE day >= DATE '2025-10-01'
GROUP BY day
ORDER BY day DESC
LIMIT 30
