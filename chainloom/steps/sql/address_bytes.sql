-- Every log's address beside its stored form.
SELECT landed.address, address AS stored FROM {{parsed_logs}}
