-- The default token's first-time senders per day.
SELECT first_day, count(*) AS new_senders_that_day
FROM {{sender_days_span}}
WHERE first_day >= DATE '2025-11-01'
GROUP BY first_day
ORDER BY first_day DESC
LIMIT 30
