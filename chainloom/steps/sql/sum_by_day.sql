-- The USD volume of all trades per day.
SELECT day, sum(amount_usd) AS volume_usd FROM {{provider_trades}} GROUP BY day
