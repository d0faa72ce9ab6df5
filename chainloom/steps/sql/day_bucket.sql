-- Every cached block with its UTC day.
SELECT *, (block_time AT TIME ZONE 'UTC')::DATE AS day FROM block_cache
