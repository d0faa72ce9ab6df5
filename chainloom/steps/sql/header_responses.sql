-- The usable items of the header answers.
SELECT response_id, block_number, block_time FROM {{header_results}}
WHERE block_number IS NOT NULL AND block_time IS NOT NULL
