-- The valid logs of both default loads, with the rank by which a load prefers versions of an event.
SELECT 'erc20_transfers' AS load_table, token_address AS contract, tx_hash, log_index,
    block_number, amount_raw::VARCHAR AS amount, block_hash, removed, batch_id, landed_at,
    rank() OVER (ORDER BY block_number, from_address, to_address, amount_raw) AS rank
FROM {{valid_token_transfers}}
UNION ALL
SELECT 'uniswap_v3_swaps', pool_address, tx_hash, log_index,
    block_number, amount0_raw::VARCHAR, block_hash, removed, batch_id, landed_at,
    rank() OVER (
        ORDER BY block_number, sender, recipient,
            amount0_raw, amount1_raw, sqrt_price_x96, liquidity, tick
    )
FROM {{valid_swaps}}
WHERE pool_address = '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640'
