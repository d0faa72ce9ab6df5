-- The coordinates of every stored transfer as hex text.
SELECT printf('0x%x', block_number) AS block_number, tx_hash, printf('0x%x', log_index) AS log_index
FROM {{stored_transfers}}
