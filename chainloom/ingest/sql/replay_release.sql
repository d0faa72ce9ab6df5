-- What one release does with each event that had a log before its block had a header.
WITH first_headers AS (
    SELECT block_number, min(received_at) AS known_at
    FROM {{header_results}}
    WHERE block_time IS NOT NULL
    GROUP BY ALL
), events AS (
    SELECT load_table, tx_hash, log_index, bool_or(known_at <= landed_at) IS TRUE AS stored,
        arg_min({'block': block_number, 'time': block_time, 'amount': amount}, rank)
            FILTER (block_time IS NOT NULL) AS best
    FROM {{ranked_events}}
    LEFT JOIN first_headers USING (block_number)
    LEFT JOIN {{block_times}} USING (block_number)
    GROUP BY ALL
    HAVING bool_or((known_at <= landed_at) IS NOT TRUE)
)
SELECT load_table, tx_hash, log_index,
    CASE WHEN stored THEN 'already_stored' WHEN best IS NULL THEN 'waiting' ELSE 'released' END
        AS outcome,
    if(stored, NULL, best.block) AS block_number, if(stored, NULL, best.time) AS block_time,
    if(stored, NULL, best.amount) AS amount_raw
FROM events
