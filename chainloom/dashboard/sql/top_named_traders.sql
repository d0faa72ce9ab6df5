-- The default pair's 20 largest named traders.
SELECT * FROM {{named_traders}}
ORDER BY volume_usd DESC NULLS LAST, tx_from, name NULLS LAST
LIMIT 20
