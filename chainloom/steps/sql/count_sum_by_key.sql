-- Every trader's trades and USD volume.
SELECT tx_from, count(*) AS tx_count, sum(amount_usd) AS volume_usd
FROM {{provider_trades}}
GROUP BY tx_from
