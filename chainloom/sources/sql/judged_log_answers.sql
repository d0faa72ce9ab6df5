-- Every answer to a log request, and whether it is good.
SELECT * REPLACE (lower(address) AS address, lower(topic0) AS topic0),
    coalesce(
        CASE WHEN http_status = 200 AND json_valid(body)
            THEN json_type(body, '$.result') = 'ARRAY' END,
        false
    ) AS good
FROM log_responses
