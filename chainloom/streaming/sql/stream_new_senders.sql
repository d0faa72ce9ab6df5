-- The default token's first-time senders per day, in one pass.
SELECT first_day, count(*) AS new_senders FROM {{upsert_first_seen}} GROUP BY first_day
