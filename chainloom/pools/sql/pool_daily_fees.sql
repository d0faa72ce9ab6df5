-- Every pool's daily inflow and the fee on it.
SELECT pool_address, day, count(*) AS swaps,
    sum(greatest(amount0_raw, 0)) AS paid_in0_raw,
    sum(greatest(amount1_raw, 0)) AS paid_in1_raw,
    (paid_in0_raw::HUGEINT * fee // 1000000)::DECIMAL(38, 0) AS fees0_raw,
    (paid_in1_raw::HUGEINT * fee // 1000000)::DECIMAL(38, 0) AS fees1_raw
FROM {{stored_swaps}}
LEFT JOIN {{watch_list}} ON address = pool_address
GROUP BY pool_address, day, fee
