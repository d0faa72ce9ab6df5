-- The results in complete header answers; a field is null unless it is well-formed hex text.
WITH items AS (
    SELECT response_id, received_at,
        unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$[*].result') END) AS result
    FROM header_responses
    WHERE http_status = 200
), digits AS (
    SELECT response_id, received_at,
        regexp_extract(lower(result -> 'number'), '^"(0x)?([0-9a-f]{1,15})"$', 2) AS number,
        regexp_extract(lower(result -> 'hash'), '^"(0x)?([0-9a-f]{64})"$', 2) AS hash,
        regexp_extract(lower(result -> 'timestamp'), '^"(0x)?([0-9a-f]{1,9})"$', 2) AS seconds
    FROM items
)
SELECT response_id, received_at,
    ('0x' || nullif(number, ''))::BIGINT AS block_number,
    '0x' || nullif(hash, '') AS block_hash,
    to_timestamp(('0x' || nullif(seconds, ''))::BIGINT) AS block_time
FROM digits
