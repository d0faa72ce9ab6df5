-- The landed logs and those of all good answers.
WITH pages AS (
    SELECT *, unnest(json_extract(if(good, body, '{}'), '$.result[*]')) AS item
    FROM {{judged_log_answers}}
)
SELECT * FROM raw_logs
UNION ALL
SELECT item ->> 'address', try_cast(item -> 'topics' AS VARCHAR[]), item ->> 'data',
    item ->> 'blockNumber', item ->> 'blockHash', item ->> 'transactionHash', item ->> 'logIndex',
    try_cast(item ->> 'removed' AS BOOLEAN), response_id, received_at
FROM pages
