-- Each raw log, as `landed`, with its hex fields normalized; a malformed field is null.
SELECT landed, removed, batch_id, landed_at,
    '0x' || nullif(regexp_extract(lower(address), '^(0x)?([0-9a-f]{40})$', 2), '') AS address,
    '0x' || nullif(regexp_extract(lower(transaction_hash), '^(0x)?([0-9a-f]{64})$', 2), '')
        AS tx_hash,
    '0x' || nullif(regexp_extract(lower(block_hash), '^(0x)?([0-9a-f]{64})$', 2), '') AS block_hash,
    ('0x' || nullif(regexp_extract(lower(block_number), '^(0x)?([0-9a-f]{1,15})$', 2), ''))::BIGINT
        AS block_number,
    ('0x' || nullif(regexp_extract(lower(log_index), '^(0x)?([0-9a-f]{1,15})$', 2), ''))::BIGINT
        AS log_index,
    [nullif(regexp_extract(lower(topic), '^(0x)?([0-9a-f]{64})$', 2), '') FOR topic IN topics]
        AS topics,
    CASE WHEN regexp_full_match(lower(data), '(0x)?([0-9a-f]{64})*')
        THEN regexp_extract_all(lower(data), '[0-9a-f]{64}') END AS words
FROM raw_logs AS landed
