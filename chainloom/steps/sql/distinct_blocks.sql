-- The blocks that have logs.
SELECT DISTINCT block_number FROM {{parsed_logs}} WHERE block_number IS NOT NULL
