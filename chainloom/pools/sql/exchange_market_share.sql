-- Each exchange's weekly figures and share of volume per chain.
WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, blockchain, project, count(*) AS trades,
        count(DISTINCT tx_from) AS traders, coalesce(sum(amount_usd), 0) AS volume_usd
    FROM {{provider_trades}}
    GROUP BY ALL
)
SELECT *,
    volume_usd::DOUBLE / nullif(sum(volume_usd) OVER (PARTITION BY week_start, blockchain), 0)
        AS volume_share
FROM weekly
