-- The default token's daily figures on every chain, in one pass.
SELECT blockchain, day, count(*) AS transfers, sum(amount_raw) AS volume_usdc,
    count(DISTINCT from_address) AS active_senders
FROM {{provider_token_transfers}}
GROUP BY blockchain, day
