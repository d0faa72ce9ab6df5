-- The transfer and swap logs that cannot be stored.
SELECT batch_id, landed.transaction_hash, landed.log_index, event, violation
FROM {{checked_logs}}
WHERE violation IS NOT NULL
