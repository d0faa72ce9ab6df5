-- The trades of the default pair.
SELECT * FROM {{scan_trades}} WHERE token_pair IN ('USDC-WETH', 'WETH-USDC')
