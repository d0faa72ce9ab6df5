-- The uncached blocks of the default token's timed transfers.
SELECT * FROM {{block_times}}
SEMI JOIN {{valid_token_transfers}} USING (block_number)
ANTI JOIN block_cache USING (block_number)
