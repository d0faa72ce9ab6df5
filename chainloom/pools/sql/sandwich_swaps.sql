-- The swaps that lie right between another party's trade and its reversal.
WITH swaps AS (
    SELECT *,
        row_number() OVER (PARTITION BY pool_address, block_number ORDER BY log_index, tx_hash)
            AS place
    FROM {{stored_swaps}}
)
SELECT victim.tx_hash, victim.log_index, pool_address, front.recipient AS attacker,
    front.tx_hash AS front_tx, back.tx_hash AS back_tx,
    -(front.amount0_raw + back.amount0_raw) AS gain0_raw,
    -(front.amount1_raw + back.amount1_raw) AS gain1_raw
FROM swaps AS victim
JOIN swaps AS front USING (pool_address, block_number)
JOIN swaps AS back USING (pool_address, block_number)
WHERE front.place = victim.place - 1 AND back.place = victim.place + 1
    AND victim.tx_hash NOT IN (front.tx_hash, back.tx_hash) AND front.tx_hash <> back.tx_hash
    AND front.recipient = back.recipient AND front.recipient <> victim.recipient
    AND victim.amount0_raw <> 0
    AND sign(front.amount0_raw) = sign(victim.amount0_raw)
    AND sign(back.amount0_raw) = -sign(victim.amount0_raw)
