-- The loaded facts of withdrawn sightings, each with the log that takes its place, if any.
WITH sighted AS MATERIALIZED (
    SELECT *, bool_or(removed IS TRUE) OVER (
        PARTITION BY load_table, block_hash, tx_hash, log_index
    ) AS withdrawn
    FROM {{ranked_events}}
    WHERE block_hash IS NOT NULL
), successors AS (
    SELECT * FROM sighted
    JOIN {{block_times}} USING (block_number)
    WHERE NOT withdrawn
    QUALIFY row_number() OVER (
        PARTITION BY load_table, tx_hash, log_index ORDER BY block_number DESC, landed_at DESC, rank
    ) = 1
)
SELECT load_table, tx_hash, log_index, if(block_time IS NULL, 'delete', 'replace') AS action,
    facts.block_number AS old_block, successors.block_number, block_time,
    successors.amount AS amount_raw
FROM {{loaded_facts}} AS facts
SEMI JOIN (FROM sighted WHERE withdrawn)
    USING (load_table, contract, tx_hash, log_index, block_number)
LEFT JOIN successors USING (load_table, tx_hash, log_index)
