-- The words of each document that lie in a window of a benchmark item, found at every place.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), places AS MATERIALIZED (
    SELECT doc_id, item_id, place, n_words, string_agg(word || ' ', '') OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead, word
    FROM (
        SELECT doc_id, item_id, number, len(words) AS n_words,
            generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM (SELECT *, row_number() OVER () AS number FROM worded)
    )
), occurrences AS (
    SELECT doc.doc_id, item.item_id, doc.place, 10 AS size
    FROM places AS doc JOIN places AS item USING (ahead)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.place + 9 <= item.n_words
    UNION ALL
    SELECT doc.doc_id, item.item_id, doc.place, item.n_words
    FROM places AS doc JOIN places AS item USING (word)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.place = 1 AND item.n_words < 10
        AND starts_with(doc.ahead, item.ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT *, unnest(range(place, place + size)) AS hit FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
