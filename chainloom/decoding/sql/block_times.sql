-- One time per block, from the answer that came last.
SELECT block_number, block_time
FROM {{header_results}}
WHERE block_number IS NOT NULL AND block_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY received_at DESC, block_time DESC) = 1
