-- Supply and holders of the default token, recounted from all history for every day.
WITH transfers AS (
    SELECT day,
        if(from_address = '0x' || repeat('0', 40), amount_raw, 0) AS minted,
        if(to_address = '0x' || repeat('0', 40), amount_raw, 0) AS burned
    FROM {{stored_token_transfers}}
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM transfers
), holdings AS (
    SELECT calendar.day, address
    FROM calendar
    JOIN {{daily_balances}} AS changes ON changes.day <= calendar.day
    WHERE address <> '0x' || repeat('0', 40)
    GROUP BY ALL
    HAVING sum(net_change) > 0
), supply AS (
    SELECT day, coalesce(sum(minted), 0) AS minted, coalesce(sum(burned), 0) AS burned
    FROM calendar
    LEFT JOIN transfers USING (day)
    GROUP BY day
)
SELECT *, sum(minted - burned) OVER (ORDER BY day) AS net_supply,
    (SELECT count(*) FROM holdings WHERE holdings.day = supply.day) AS holders
FROM supply
