-- The default token's distinct senders of the last 1, 7 and 30 days, recounted for every day.
WITH active AS (
    SELECT DISTINCT day, from_address FROM {{provider_token_transfers}}
    WHERE from_address IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM active
)
SELECT calendar.day,
    count(DISTINCT from_address) FILTER (active.day = calendar.day) AS active_1d,
    count(DISTINCT from_address) FILTER (active.day > calendar.day - 7) AS active_7d,
    count(DISTINCT from_address) AS active_30d
FROM calendar
LEFT JOIN active ON active.day BETWEEN calendar.day - 29 AND calendar.day
GROUP BY calendar.day
