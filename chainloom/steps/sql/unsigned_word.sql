-- The first data word of every transfer log, with its unsigned value.
SELECT '0x' || word AS word, unsigned::VARCHAR AS value
FROM {{checked_logs}}
JOIN {{word_values}} ON word = words[1]
WHERE event = 'transfer'
