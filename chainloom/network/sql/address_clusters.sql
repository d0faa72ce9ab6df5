-- The components of the unlabelled addresses, by passing the lowest address along the links.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([source, target]) AS address, unnest([target, source]) AS other
    FROM {{payment_edges}}
    WHERE source NOT IN (SELECT address FROM {{lowest_owners}})
        AND target NOT IN (SELECT address FROM {{lowest_owners}})
), clusters (address, cluster) USING KEY (address) AS (
    SELECT DISTINCT address, address FROM links
    UNION ALL
    SELECT other, min(changed.cluster)
    FROM clusters AS changed
    JOIN links USING (address)
    JOIN recurring.clusters AS known ON known.address = other
    WHERE changed.cluster < known.cluster
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM clusters
