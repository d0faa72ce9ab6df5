-- The runs of blocks that were asked for but never answered well, found block by block.
WITH asked AS (
    SELECT address, topic0, good, unnest(range(from_block, to_block + 1)) AS block
    FROM {{judged_log_answers}}
), unfetched AS (
    SELECT address, topic0, block,
        block - row_number() OVER (PARTITION BY address, topic0 ORDER BY block) AS run
    FROM asked
    GROUP BY address, topic0, block
    HAVING NOT bool_or(good)
)
SELECT address, topic0, min(block) AS first_block, max(block) AS last_block
FROM unfetched
GROUP BY address, topic0, run
