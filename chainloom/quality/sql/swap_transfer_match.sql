-- Per transaction, the default pool's net inflow by its swaps and by the transfers.
WITH swaps AS (
    SELECT tx_hash, pool_address, count(*) AS swaps, sum(amount0_raw) AS swap_net_raw
    FROM {{stored_swaps}}
    WHERE pool_address = '0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640'
    GROUP BY ALL
)
SELECT swaps.tx_hash, swaps, swap_net_raw,
    sum(amount_raw * ((to_address = pool_address)::INT - (from_address = pool_address)::INT))
        AS transfer_net_raw,
    CASE
        WHEN transfer_net_raw IS NULL THEN 'no_transfers'
        WHEN transfer_net_raw = swap_net_raw THEN 'match'
        ELSE 'differs'
    END AS status
FROM swaps
LEFT JOIN {{stored_token_transfers}} AS legs
    ON legs.tx_hash = swaps.tx_hash AND pool_address IN (from_address, to_address)
GROUP BY swaps.tx_hash, swaps, swap_net_raw
