-- The distinct traders per day.
SELECT day, count(DISTINCT tx_from) AS traders FROM {{provider_trades}} GROUP BY day
