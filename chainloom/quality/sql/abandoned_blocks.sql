-- The blocks with a withdrawn log.
SELECT block_number, block_hash, count(DISTINCT (tx_hash, log_index)) AS events,
    count(DISTINCT (tx_hash, log_index)) FILTER (removed) AS withdrawn_events,
    min(landed_at) FILTER (removed) AS first_withdrawn_at
FROM {{parsed_logs}}
WHERE block_number IS NOT NULL AND block_hash IS NOT NULL
    AND tx_hash IS NOT NULL AND log_index IS NOT NULL
GROUP BY block_number, block_hash
HAVING bool_or(removed)
