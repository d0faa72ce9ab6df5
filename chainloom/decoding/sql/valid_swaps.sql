-- The valid swap logs, decoded.
WITH numbers AS MATERIALIZED {{word_values}}
SELECT address AS pool_address, tx_hash, log_index, block_number,
    '0x' || topics[2][25:] AS sender,
    '0x' || topics[3][25:] AS recipient,
    amount0.signed AS amount0_raw,
    amount1.signed AS amount1_raw,
    price.unsigned AS sqrt_price_x96,
    depth.unsigned AS liquidity,
    step.signed::VARCHAR::INTEGER AS tick,
    block_hash, removed, batch_id, landed_at
FROM (SELECT * FROM {{checked_logs}} WHERE event = 'swap' AND violation IS NULL)
JOIN numbers AS amount0 ON amount0.word = words[1]
JOIN numbers AS amount1 ON amount1.word = words[2]
JOIN numbers AS price ON price.word = words[3]
JOIN numbers AS depth ON depth.word = words[4]
JOIN numbers AS step ON step.word = words[5]
