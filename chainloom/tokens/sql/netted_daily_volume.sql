-- The default token's daily volume, gross and netted within transactions.
WITH transfers AS {{stored_token_transfers}},
sides (day, tx_hash, address, change) AS (
    SELECT day, tx_hash, to_address, amount_raw FROM transfers
    UNION ALL
    SELECT day, tx_hash, from_address, -amount_raw FROM transfers
), nets AS (
    SELECT day, greatest(sum(change), 0) AS gained FROM sides GROUP BY day, tx_hash, address
)
SELECT day, count(DISTINCT tx_hash) AS transactions, count(*) AS transfers,
    sum(amount_raw) AS gross_raw,
    (SELECT sum(gained) FROM nets WHERE nets.day = transfers.day) AS net_raw
FROM transfers
GROUP BY day
