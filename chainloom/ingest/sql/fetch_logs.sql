-- The logs in the first good answer to each request.
WITH answers AS (
    SELECT response_id, json_extract(if(good, body, '{}'), '$.result[*]') AS items
    FROM {{judged_log_answers}}
    WHERE good
    QUALIFY response_id = min(response_id) OVER (PARTITION BY address, topic0, from_block, to_block)
), logs AS (
    SELECT response_id, (generate_subscripts(items, 1) - 1)::INTEGER AS position,
        unnest(items) AS item
    FROM answers
)
SELECT response_id, position, item ->> 'address' AS address,
    try_cast(item -> 'topics' AS VARCHAR[]) AS topics, item ->> 'data' AS data,
    item ->> 'blockNumber' AS block_number, item ->> 'transactionHash' AS transaction_hash,
    item ->> 'logIndex' AS log_index
FROM logs
