-- The 20 largest traders.
SELECT * FROM {{count_sum_by_key}} ORDER BY volume_usd DESC NULLS LAST, tx_from NULLS LAST LIMIT 20
