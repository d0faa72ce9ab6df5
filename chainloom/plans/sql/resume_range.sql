-- Where each load resumes under the look-back limit.
WITH positions AS (
    SELECT load_table, max(block_number) AS last_block,
        (SELECT max(block_number) FROM {{block_times}}) AS head_block
    FROM (VALUES ('erc20_transfers'), ('uniswap_v3_swaps')) AS loads (load_table)
    LEFT JOIN block_load USING (load_table)
    GROUP BY load_table
)
SELECT *,
    CASE WHEN head_block IS NOT NULL THEN greatest(last_block, head_block - 100, 0) END
        AS start_block,
    CASE WHEN head_block IS NOT NULL THEN greatest(start_block - last_block - 1, 0) END
        AS skipped_blocks
FROM positions
