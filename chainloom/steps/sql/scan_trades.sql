-- The provider's trades.
SELECT * EXCLUDE (day) FROM {{provider_trades}}
