-- The provider's transfers of the default token.
SELECT * EXCLUDE (day) FROM {{provider_token_transfers}}
