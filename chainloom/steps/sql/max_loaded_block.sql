-- The highest ledger block of each fact table.
SELECT load_table, last_block FROM {{resume_range}}
