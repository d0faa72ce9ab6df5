-- The default token's transfers in the spot-check block.
SELECT * EXCLUDE (day) FROM {{provider_token_transfers}}
WHERE blockchain = 'ethereum' AND block_number = 24060957
