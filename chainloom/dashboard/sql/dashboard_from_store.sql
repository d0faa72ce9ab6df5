-- Daily figures of the default token in the store after one load.
WITH transfers AS (
    SELECT from_address, amount_raw, (block_time AT TIME ZONE 'UTC')::DATE AS day,
        min(day) OVER (PARTITION BY from_address) AS first_day
    FROM {{ingest_transfers}}
    WHERE blockchain = 'ethereum' AND token_address = '0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48'
)
SELECT day, count(*) AS transfers, sum(amount_raw::DECIMAL(38, 0)) AS volume_usdc,
    count(DISTINCT from_address) AS active_senders,
    count(DISTINCT from_address) FILTER (day = first_day) AS new_senders
FROM transfers
GROUP BY day
