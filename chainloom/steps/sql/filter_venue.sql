-- The trades of the default exchange and chain.
SELECT * FROM {{scan_trades}} WHERE blockchain = 'ethereum' AND project = 'uniswap'
