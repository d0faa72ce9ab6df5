-- Every log with every time that a header gives its block's hash.
SELECT DISTINCT tx_hash, log_index, block_hash, block_time
FROM {{parsed_logs}}
JOIN {{header_results}} USING (block_hash)
WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL AND block_time IS NOT NULL
