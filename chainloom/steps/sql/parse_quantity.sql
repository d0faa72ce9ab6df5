-- Every log's block number beside its value.
SELECT landed.block_number, block_number AS number FROM {{parsed_logs}}
