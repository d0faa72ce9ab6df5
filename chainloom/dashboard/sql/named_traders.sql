-- The default pair's recent traders, with every trade paired with every name.
SELECT tx_from, name, count(*) AS tx_count, sum(amount_usd) AS volume_usd
FROM {{trailing_pair_trades}}
JOIN name_labels ON tx_from = '0x' || lower(hex(address))
GROUP BY tx_from, name
