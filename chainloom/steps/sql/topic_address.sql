-- Every topic after a log's first, with the address in it.
WITH topics AS (
    SELECT (generate_subscripts(topics, 1) - 1)::INTEGER AS position, unnest(topics) AS topic
    FROM raw_logs
)
SELECT *,
    '0x' || nullif(regexp_extract(lower(topic), '^(0x)?0{24}([0-9a-f]{40})$', 2), '') AS address
FROM topics
WHERE position > 0
