-- The trades from a week before the report day on.
SELECT * EXCLUDE (day) FROM {{provider_trades}}
WHERE day >= DATE '2025-11-23' AND block_month >= DATE '2025-09-30'
