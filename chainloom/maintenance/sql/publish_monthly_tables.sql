-- Control figures of the provider's exports, which the published tables must repeat.
WITH exports AS (
    SELECT 'token_transfers' AS source_table, * FROM token_transfers
    UNION ALL BY NAME
    SELECT 'dex_trades' AS source_table, * FROM dex_trades
)
SELECT source_table, block_month, blockchain, count(*) AS row_count,
    count(DISTINCT tx_hash) AS transactions,
    min(block_time) AS first_time, max(block_time) AS last_time
FROM exports
GROUP BY ALL
