-- The first and last day of the default token's senders.
SELECT * FROM {{sender_days_span}}
