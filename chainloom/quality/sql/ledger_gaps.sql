-- The holes in the transfer ledger, with the provider's rows in each.
WITH holes AS (
    SELECT block_number + 1 AS first_block,
        lead(block_number) OVER (ORDER BY block_number) - 1 AS last_block
    FROM block_load
    WHERE load_table = 'erc20_transfers'
    QUALIFY last_block >= first_block
)
SELECT first_block, last_block, last_block - first_block + 1 AS blocks,
    count(block_number) AS provider_rows
FROM holes
LEFT JOIN (SELECT * FROM {{provider_token_transfers}} WHERE blockchain = 'ethereum')
    ON block_number BETWEEN first_block AND last_block
GROUP BY first_block, last_block
