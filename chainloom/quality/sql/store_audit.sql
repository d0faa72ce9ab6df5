-- The ways in which facts, block cache and ledger disagree on a block.
WITH facts AS (
    SELECT 'erc20_transfers' AS load_table, block_number, block_time FROM erc20_transfers
    UNION ALL
    SELECT 'uniswap_v3_swaps', block_number, block_time FROM uniswap_v3_swaps
), blocks AS (
    SELECT load_table, block_number, count(facts.block_time) AS fact_rows,
        count(ledger.load_table) = 0 AS not_in_ledger,
        count(facts.block_time) = 0 AS no_facts,
        count(block_cache.block_time) = 0 AS not_in_cache,
        bool_or(facts.block_time <> block_cache.block_time) AS time_differs
    FROM facts
    FULL JOIN (SELECT DISTINCT * FROM block_load) AS ledger USING (load_table, block_number)
    LEFT JOIN block_cache USING (block_number)
    WHERE load_table IN ('erc20_transfers', 'uniswap_v3_swaps')
    GROUP BY load_table, block_number
)
SELECT load_table, block_number, issue, fact_rows
FROM blocks UNPIVOT (applies FOR issue IN (not_in_ledger, no_facts, not_in_cache, time_differs))
WHERE applies
