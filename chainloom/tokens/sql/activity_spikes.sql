-- The days with at least twice the median count of the 14 calendar days before.
WITH counts AS (
    SELECT blockchain, token_address, day, count(*) AS transfers
    FROM {{provider_transfers}}
    WHERE token_address IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT blockchain, token_address,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM counts
    GROUP BY blockchain, token_address
)
SELECT *, median(coalesce(transfers, 0)) OVER recent AS baseline, transfers / baseline AS ratio
FROM calendar
LEFT JOIN counts USING (blockchain, token_address, day)
WINDOW recent AS (
    PARTITION BY blockchain, token_address ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 14 AND baseline > 0 AND transfers >= 2 * baseline
