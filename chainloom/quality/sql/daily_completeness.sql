-- Per day, the rows and volume of the store and of the provider's latest versions.
WITH ours AS (
    SELECT * FROM {{stored_token_transfers}} WHERE blockchain = 'ethereum'
), theirs AS (
    SELECT * FROM {{provider_token_transfers}}
    WHERE blockchain = 'ethereum' AND log_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash, log_index
        ORDER BY loaded_at DESC, block_time DESC, amount_raw DESC NULLS LAST
    ) = 1
)
SELECT day, count(ours.tx_hash) AS our_rows, count(theirs.tx_hash) AS their_rows,
    count(ours.tx_hash || theirs.tx_hash) AS shared_rows,
    coalesce(sum(ours.amount_raw), 0) AS our_volume,
    coalesce(sum(theirs.amount_raw), 0) AS their_volume
FROM ours
FULL JOIN theirs USING (tx_hash, log_index, day)
GROUP BY day
