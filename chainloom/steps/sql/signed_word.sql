-- The first data word of every swap log, with its signed value.
SELECT '0x' || word AS word, signed::VARCHAR AS value
FROM {{checked_logs}}
JOIN {{word_values}} ON word = words[1]
WHERE event = 'swap'
