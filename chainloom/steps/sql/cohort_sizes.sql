-- The default token's senders per first day.
SELECT first_day, count(*) AS senders FROM {{sender_days_span}} GROUP BY first_day
