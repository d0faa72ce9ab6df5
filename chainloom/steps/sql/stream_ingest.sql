-- The ledger after all landed transfers of the default token were loaded.
SELECT block_number, load_table FROM block_load
UNION
SELECT * FROM {{sink_block_load}}
