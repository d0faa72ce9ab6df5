-- Each sender's runs of transfers without a pause of over 30 minutes.
WITH paused AS (
    SELECT from_address AS sender, block_time, amount_raw,
        block_time > lag(block_time) OVER history + INTERVAL 30 MINUTE AS opens
    FROM {{stored_token_transfers}}
    WINDOW history AS (PARTITION BY from_address ORDER BY block_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender ORDER BY block_time) AS burst
    FROM paused
)
SELECT sender, min(block_time) AS first_time, max(block_time) AS last_time, count(*) AS transfers,
    sum(amount_raw) AS total_sent
FROM numbered
GROUP BY sender, burst
