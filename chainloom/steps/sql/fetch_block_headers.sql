-- The times of the blocks that have logs.
SELECT * FROM {{block_times}} SEMI JOIN {{distinct_blocks}} USING (block_number)
