-- The default pair's trades in the week up to the report day, on any chain and exchange.
SELECT * FROM {{provider_trades}}
WHERE token_pair IN ('USDC-WETH', 'WETH-USDC')
    AND day >= DATE '2025-11-23' AND block_month >= DATE '2025-09-30'
