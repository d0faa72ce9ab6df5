-- One row per landed event, and whether its copies disagree.
SELECT tx_hash, log_index, min(block_number) AS block_number, count(*) AS copies,
    min(landed_at) AS first_landed_at,
    count(DISTINCT (block_number, regexp_replace(lower(landed.data), '^0x', ''))) > 1 AS conflicting
FROM {{parsed_logs}}
WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL AND block_number IS NOT NULL
GROUP BY tx_hash, log_index
