-- One row per field of every log that fits its contract's description.
WITH entries AS (
    SELECT address, unnest(abi, max_depth := 2), generate_subscripts(abi, 1) AS place
    FROM {{watch_list}}
), events AS (
    SELECT address, regexp_replace(lower(topic0), '^0x', '') AS topic, event_name,
        [input FOR input IN inputs IF input.is_indexed] AS indexed,
        [input FOR input IN inputs IF input.is_indexed IS NOT TRUE] AS others
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY address, topic ORDER BY place) = 1
), logs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS log_id
    FROM {{parsed_logs}}
    JOIN events USING (address)
    WHERE topics[1] = topic AND tx_hash IS NOT NULL AND log_index IS NOT NULL
        AND len(topics) = len(indexed) + 1 AND list_count(topics) = len(topics)
        AND len(words) >= len(others)
), fields AS (
    SELECT log_id, address, tx_hash, log_index, event_name,
        unnest(indexed || others, max_depth := 2),
        unnest(topics[2:] || words[:len(others)]) AS word
    FROM logs
), checked AS (
    SELECT *,
        256 - if(abi_type = 'address', 160, regexp_extract(abi_type, '\d+')::INTEGER) AS spare,
        unhex(word)::BIT::VARCHAR AS bits,
        if(abi_type LIKE 'int%', bits[spare + 1], '0') AS padding
    FROM fields
)
SELECT address, tx_hash, log_index, event_name, field_name, CASE
    WHEN abi_type = 'address' THEN '0x' || word[25:]
    WHEN abi_type LIKE 'int%' THEN signed::VARCHAR
    ELSE unsigned::VARCHAR
END AS field_value
FROM checked
JOIN {{word_values}} USING (word)
QUALIFY bool_and(left(bits, spare) = repeat(padding, spare)) OVER (PARTITION BY log_id)
