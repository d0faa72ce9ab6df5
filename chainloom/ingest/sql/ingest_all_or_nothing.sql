-- The verdict on each delivery, and the keys that it was the first loaded one to bring.
WITH offered AS (
    SELECT batch_id, tx_hash, log_index,
        bool_or(violation IS NOT NULL OR block_time IS NULL) OVER (PARTITION BY batch_id) AS refused
    FROM {{checked_logs}}
    LEFT JOIN {{block_times}} USING (block_number)
    WHERE event = 'transfer' AND address = '0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48'
), ranked AS (
    SELECT *, min(batch_id) FILTER (NOT refused) OVER (PARTITION BY tx_hash, log_index) AS first_id
    FROM offered
)
SELECT batch_id, if(refused, 'refused', 'loaded') AS status, count(*) AS rows_offered,
    count(DISTINCT (tx_hash, log_index)) FILTER (batch_id = first_id) AS rows_inserted
FROM ranked
GROUP BY batch_id, refused
