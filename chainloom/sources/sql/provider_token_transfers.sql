-- The provider's transfers of the default token, on all chains.
SELECT * FROM {{provider_transfers}}
WHERE token_address = '0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48'
