-- Overlapping ten-block requests from each load's resume point to the head.
WITH starts AS (
    SELECT load_table,
        unnest(range(coalesce(last_block, greatest(head_block - 100, 0)), head_block + 1, 9))
            AS from_block
    FROM {{resume_range}}
)
SELECT *, from_block + 9 AS to_block FROM starts
