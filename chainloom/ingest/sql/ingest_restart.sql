-- The ledger after both loads, with each block's cached time and number of facts.
WITH loaded AS (
    SELECT 'erc20_transfers' AS load_table, block_number, block_time FROM {{due_transfers}}
    UNION
    SELECT 'uniswap_v3_swaps', block_number, block_time FROM {{due_swaps}}
), ledger AS (
    SELECT load_table, block_number FROM block_load
    UNION
    SELECT load_table, block_number FROM loaded
), facts AS (
    SELECT 'erc20_transfers' AS load_table, block_number, tx_hash FROM {{ingest_transfers}}
    UNION ALL
    SELECT 'uniswap_v3_swaps', block_number, tx_hash FROM {{ingest_swaps}}
)
SELECT load_table, block_number, coalesce(block_cache.block_time, added.block_time) AS block_time,
    count(tx_hash) AS fact_rows
FROM ledger
LEFT JOIN block_cache USING (block_number)
LEFT JOIN (SELECT DISTINCT block_number, block_time FROM loaded) AS added USING (block_number)
LEFT JOIN facts USING (load_table, block_number)
GROUP BY 1, 2, 3
