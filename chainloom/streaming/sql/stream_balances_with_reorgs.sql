-- Each address's net over the sightings that were never withdrawn.
WITH counted AS (
    SELECT * FROM {{standing_transfers}}
    QUALIFY row_number() OVER (
        PARTITION BY block_hash, tx_hash, log_index ORDER BY from_address, to_address, amount_raw
    ) = 1
), sides (address, received, sent) AS (
    SELECT to_address, amount_raw, 0::BIGNUM FROM counted
    UNION ALL
    SELECT from_address, 0::BIGNUM, amount_raw FROM counted
)
SELECT address, (sum(received) - sum(sent))::VARCHAR::DECIMAL(38, 0) AS net_raw
FROM sides
GROUP BY address
