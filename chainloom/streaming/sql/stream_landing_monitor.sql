-- The logs and withdrawals per hour of landing.
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, count(*) AS logs,
    count(*) FILTER (removed) AS withdrawals, max(block_number) AS highest_block
FROM {{parsed_logs}}
GROUP BY hour_start
