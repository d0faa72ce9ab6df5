-- The default token's monthly flows between owners.
SELECT block_month,
    coalesce(payer.account_owner, '(unlabelled)') AS from_owner,
    coalesce(payee.account_owner, '(unlabelled)') AS to_owner,
    count(*) AS transfers, sum(amount_raw) AS volume_raw
FROM {{provider_token_transfers}}
LEFT JOIN {{lowest_owners}} AS payer ON payer.address = from_address
LEFT JOIN {{lowest_owners}} AS payee ON payee.address = to_address
WHERE blockchain = 'ethereum'
GROUP BY ALL
