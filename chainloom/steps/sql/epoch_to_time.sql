-- The seconds in every answered header, with their instant.
SELECT epoch(block_time)::BIGINT AS epoch_seconds, block_time
FROM {{header_results}}
WHERE block_time IS NOT NULL
