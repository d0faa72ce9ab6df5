-- The transfers of the default pool's second token, valued at its price as of their block.
WITH pool AS (
    SELECT * FROM {{watch_list}} WHERE address = '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640'
), quotes AS (
    SELECT block_number AS price_block, last(sqrt_price_x96 ORDER BY log_index, tx_hash) AS root
    FROM {{stored_swaps}}
    WHERE pool_address = (SELECT address FROM pool) AND sqrt_price_x96 > 0
    GROUP BY block_number
)
SELECT tx_hash, log_index, block_number, amount_raw, price_block,
    amount_raw::DOUBLE * pow(pow(2, 96) / root::DOUBLE, 2) / 1e6 AS amount_usd
FROM {{provider_transfers}}
ASOF LEFT JOIN quotes ON block_number >= price_block
WHERE blockchain = 'ethereum' AND token_address = (SELECT token1 FROM pool)
