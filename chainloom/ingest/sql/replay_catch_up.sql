-- Three runs of both loads, each starting where the last successful one ended.
WITH RECURSIVE loads (load_table, contract, topic) AS (
    VALUES
        ('erc20_transfers', '0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48',
            '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'),
        ('uniswap_v3_swaps', '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640',
            '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67')
), known (run) AS MATERIALIZED (
    (WITH cutoff AS (SELECT TIMESTAMPTZ '2025-12-15 00:00:00Z') SELECT 1, * FROM {{known_blocks}})
    UNION ALL
    (WITH cutoff AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00Z') SELECT 2, * FROM {{known_blocks}})
    UNION ALL
    (WITH cutoff AS (SELECT TIMESTAMPTZ '2026-01-17 00:00:00Z') SELECT 3, * FROM {{known_blocks}})
), heads AS (
    SELECT run, load_table, block_number AS head_block FROM known WHERE kind = 'head'
), attempts AS (
    SELECT 0 AS run, load_table, NULL::BIGINT AS start_block, NULL::BIGINT AS head_block,
        0::BIGINT AS unfetched_blocks, 0::BIGINT AS untimed_blocks, false AS failed,
        coalesce(max(block_number), 0) AS resumes_at
    FROM loads LEFT JOIN block_load USING (load_table)
    GROUP BY load_table
    UNION ALL
    SELECT heads.run, heads.load_table, earlier.resumes_at, heads.head_block,
        count(*) FILTER (kind = 'unfetched') AS unfetched,
        count(DISTINCT block_number) FILTER (kind = 'untimed') AS untimed,
        heads.head_block IS NULL OR unfetched + untimed > 0 AS fails,
        greatest(earlier.resumes_at, if(fails, NULL, max(block_number) FILTER (kind = 'timed')))
    FROM attempts AS earlier
    JOIN heads ON heads.run = earlier.run + 1 AND heads.load_table = earlier.load_table
    LEFT JOIN known ON known.run = heads.run AND known.load_table = heads.load_table
        AND block_number BETWEEN earlier.resumes_at AND heads.head_block
    GROUP BY 1, 2, 3, 4
), stored AS (
    SELECT 'erc20_transfers' AS load_table, tx_hash, log_index FROM {{stored_transfers}}
    UNION ALL
    SELECT 'uniswap_v3_swaps', tx_hash, log_index FROM {{stored_swaps}}
), added AS (
    SELECT run, load_table, amount
    FROM known
    JOIN attempts USING (run, load_table)
    ANTI JOIN stored USING (load_table, tx_hash, log_index)
    WHERE kind = 'timed' AND NOT failed AND block_number BETWEEN start_block AND head_block
    QUALIFY row_number() OVER (PARTITION BY load_table, tx_hash, log_index ORDER BY run, rank) = 1
)
SELECT run, load_table, start_block, head_block, unfetched_blocks, untimed_blocks,
    if(failed, 'failed', 'loaded') AS status, count(amount) AS rows_inserted,
    coalesce(sum(amount::DECIMAL(38, 0)), 0) AS total_raw
FROM attempts
LEFT JOIN added USING (run, load_table)
WHERE run > 0
GROUP BY ALL
