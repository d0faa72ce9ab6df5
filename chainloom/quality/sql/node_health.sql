-- The node's answers per day, kind of request and outcome.
WITH answers AS (
    SELECT 'logs' AS request, '$.result' AS path, received_at, http_status, body FROM log_responses
    UNION ALL
    SELECT 'headers', '$', received_at, http_status, body FROM header_responses
)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, request, CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status = 429 THEN 'rate_limited'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN json_valid(body) IS NOT TRUE THEN 'broken_body'
    WHEN json_type(body, path) = 'ARRAY' THEN 'good'
    ELSE 'no_result'
END AS outcome, count(*) AS answers
FROM answers
GROUP BY ALL
