-- Each address's circles of two and three, counted from the address itself.
WITH edges AS (
    SELECT source, target FROM {{payment_edges}} WHERE has_value
), circles AS (
    SELECT one.source AS address, 2 AS length
    FROM edges AS one
    JOIN edges AS two ON two.source = one.target AND two.target = one.source
    UNION ALL
    SELECT one.source, 3
    FROM edges AS one
    JOIN edges AS two ON two.source = one.target
    JOIN edges AS three ON three.source = two.target AND three.target = one.source
)
SELECT address, count(*) FILTER (length = 2) AS two_cycles,
    count(*) FILTER (length = 3) AS three_cycles
FROM circles
GROUP BY address
