-- Every log's transaction hash beside its stored form.
SELECT landed.transaction_hash, tx_hash AS stored FROM {{parsed_logs}}
