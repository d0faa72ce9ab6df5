-- The blocks that have logs but no cached time, in ascending batches of 100.
WITH blocks AS (
    SELECT block_number FROM {{parsed_logs}} WHERE block_number IS NOT NULL
    EXCEPT
    SELECT block_number FROM block_cache
), numbered AS (
    SELECT block_number, (row_number() OVER (ORDER BY block_number) - 1) // 100 AS batch_no
    FROM blocks
)
SELECT batch_no, list(block_number ORDER BY block_number) AS numbers
FROM numbered
GROUP BY batch_no
