-- Transfer and swap logs with the first check that they fail, if any.
WITH named AS (
    SELECT *, CASE topics[1]
        WHEN 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' THEN 'transfer'
        WHEN 'c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67' THEN 'swap'
    END AS event
    FROM {{parsed_logs}}
)
SELECT *, CASE
    WHEN address IS NULL THEN 'address'
    WHEN tx_hash IS NULL THEN 'transaction_hash'
    WHEN block_number IS NULL THEN 'block_number'
    WHEN log_index IS NULL THEN 'log_index'
    WHEN (len(topics) = 3 AND topics[2][:24] || topics[3][:24] = repeat('0', 48)) IS NOT TRUE
        THEN 'topics'
    WHEN coalesce(len(words), 0) < if(event = 'swap', 5, 1) THEN 'data'
    WHEN event = 'swap' AND NOT (
        words[3][:24] = repeat('0', 24)
        AND words[4][:32] = repeat('0', 32)
        AND regexp_matches(words[5], '^(0{58}[0-7]|f{58}[89a-f])')
    ) THEN 'width'
END AS violation
FROM named
WHERE event IS NOT NULL
