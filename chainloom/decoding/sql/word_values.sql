-- Each distinct topic and data word as an unsigned and a signed number, summed bit by bit.
WITH RECURSIVE powers (place, value) AS (
    SELECT 0, 1::BIGNUM
    UNION ALL
    SELECT place + 1, value + value FROM powers WHERE place < 255
), words AS (
    SELECT DISTINCT unnest(list_concat(topics, words)) AS word FROM {{parsed_logs}}
), set_bits AS (
    SELECT word, unnest([place FOR place IN range(256) IF bits[256 - place] = '1']) AS place
    FROM (SELECT word, unhex(word)::BIT::VARCHAR AS bits FROM words)
)
SELECT word,
    coalesce(sum(value), 0::BIGNUM) AS unsigned,
    coalesce(sum(CASE WHEN place = 255 THEN -value ELSE value END), 0::BIGNUM) AS signed
FROM words
LEFT JOIN set_bits USING (word)
LEFT JOIN powers USING (place)
GROUP BY word
