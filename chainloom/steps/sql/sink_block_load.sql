-- The unrecorded blocks of the default token's timed transfers.
SELECT block_number, 'erc20_transfers' AS load_table FROM {{block_times}}
SEMI JOIN {{valid_token_transfers}} USING (block_number)
EXCEPT
SELECT block_number, load_table FROM block_load
