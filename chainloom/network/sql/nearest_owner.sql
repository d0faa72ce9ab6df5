-- Each linked address's closest owner, by a breadth-first search.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([source, target]) AS address, unnest([target, source]) AS other
    FROM {{payment_edges}}
), reached (address, hops, account_owner) USING KEY (address) AS (
    SELECT address, 0, account_owner FROM {{lowest_owners}} WHERE account_owner IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(account_owner)
    FROM reached
    JOIN links USING (address)
    WHERE other NOT IN (SELECT address FROM recurring.reached)
    GROUP BY other
)
SELECT DISTINCT address, hops, account_owner FROM links LEFT JOIN reached USING (address)
