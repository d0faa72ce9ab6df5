-- Both fact tables after their loads, in the columns that they share.
SELECT 'erc20_transfers' AS load_table, token_address AS contract, tx_hash, log_index,
    block_number, amount_raw AS amount
FROM {{ingest_transfers}}
UNION ALL
SELECT 'uniswap_v3_swaps', pool_address, tx_hash, log_index, block_number, amount0_raw
FROM {{ingest_swaps}}
