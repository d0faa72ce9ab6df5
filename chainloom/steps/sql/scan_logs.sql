-- The default token's transfer logs of a block range, with all landed columns.
SELECT landed.* FROM {{parsed_logs}}
WHERE address = '0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48'
    AND topics[1] = 'ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND block_number BETWEEN 24060957 AND 27000000
