-- PageRank after 20 plain power iterations.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT source, target, count(*) OVER (PARTITION BY source) AS fanout FROM {{payment_edges}}
), nodes AS MATERIALIZED (
    SELECT source AS address FROM edges UNION SELECT target FROM edges
), scores (step, address, score) AS (
    SELECT 0, address, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, address,
        0.85 * sum(received) + (0.15 + 0.85 * sum(sum(stranded)) OVER ()) / count(*) OVER ()
    FROM (
        SELECT step, target AS address, score / fanout AS received, 0 AS stranded
        FROM scores JOIN edges ON source = address
        UNION ALL
        SELECT step, address, 0, if(address IN (SELECT source FROM edges), 0, score) FROM scores
    )
    WHERE step < 20
    GROUP BY step, address
)
SELECT address, score FROM scores WHERE step = 20
