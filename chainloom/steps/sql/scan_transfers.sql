-- The provider's transfers of the default chain.
SELECT * EXCLUDE (day) FROM {{provider_transfers}} WHERE blockchain = 'ethereum'
