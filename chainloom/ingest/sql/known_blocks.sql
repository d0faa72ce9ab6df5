-- For each of the `loads`: its events and unfetched blocks, from the answers before the `cutoff`.
WITH log_responses AS (
    SELECT answers.*, load_table FROM catch_up_log_responses AS answers
    JOIN loads ON lower(address) = contract AND lower(topic0) = topic
    WHERE received_at < (FROM cutoff)
), header_responses AS (
    FROM catch_up_header_responses WHERE received_at < (FROM cutoff)
), raw_logs AS (
    SELECT *, '' AS block_hash, false AS removed, response_id AS batch_id, NULL AS landed_at
    FROM {{fetch_logs}}
), times AS MATERIALIZED {{block_times}}
SELECT events.*, if(block_time IS NULL, 'untimed', 'timed') AS kind
FROM {{ranked_events}} AS events
LEFT JOIN times USING (block_number)
SEMI JOIN log_responses AS asked ON asked.load_table = events.load_table AND response_id = batch_id
UNION ALL BY NAME
SELECT load_table, unnest(range(first_block, last_block + 1)) AS block_number, 'unfetched' AS kind
FROM {{unfetched_ranges}}
JOIN loads ON address = contract AND topic0 = topic
UNION ALL BY NAME
SELECT load_table, (SELECT max(block_number) FROM times) AS block_number, 'head' AS kind FROM loads
