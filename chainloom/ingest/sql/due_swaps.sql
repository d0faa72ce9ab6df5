-- The default pool's timed swap logs from the resume point on.
SELECT * FROM {{valid_swaps}}
JOIN {{block_times}} USING (block_number)
WHERE pool_address = '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640' AND block_number >= (
    SELECT coalesce(max(block_number), 0) FROM block_load WHERE load_table = 'uniswap_v3_swaps'
)
