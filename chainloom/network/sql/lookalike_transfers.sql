-- Each lure with the lowest earlier payee that it imitates, from all pairs.
SELECT lure.tx_hash, lure.log_index, from_address AS victim, lure.to_address AS lookalike,
    min(paid.to_address) AS imitated
FROM {{stored_token_transfers}} AS lure
JOIN {{stored_token_transfers}} AS paid USING (from_address)
WHERE lure.amount_raw = 0 AND paid.amount_raw > 0 AND paid.block_number < lure.block_number
    AND paid.to_address <> lure.to_address
    AND left(paid.to_address, 6) = left(lure.to_address, 6)
    AND right(paid.to_address, 4) = right(lure.to_address, 4)
GROUP BY ALL
