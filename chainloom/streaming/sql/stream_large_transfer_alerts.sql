-- Each distinct large transfer of the default token, with the owners of both sides.
SELECT DISTINCT tx_hash, log_index, block_time, from_address, to_address, amount_raw,
    payer.account_owner AS from_owner, payee.account_owner AS to_owner
FROM {{provider_token_transfers}}
LEFT JOIN {{lowest_owners}} AS payer ON payer.address = from_address
LEFT JOIN {{lowest_owners}} AS payee ON payee.address = to_address
WHERE blockchain = 'ethereum' AND log_index IS NOT NULL AND amount_raw >= 50000000000
