-- The provider's transfers from a day on.
SELECT * EXCLUDE (day) FROM {{provider_transfers}}
WHERE day >= DATE '2025-11-24' AND block_month >= DATE '2025-11-01'
