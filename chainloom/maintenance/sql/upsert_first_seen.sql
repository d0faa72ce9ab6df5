-- The first and last day of each known sender of the default token, in one pass.
SELECT * FROM {{sender_days_span}} WHERE sender IS NOT NULL
