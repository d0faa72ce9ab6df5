-- The provider's transfers with a null or an identifier of the wrong length.
SELECT blockchain, '0x' || lower(hex(tx_hash)) AS tx_hash, log_index, CASE
    WHEN octet_length(tx_hash) <> 32 THEN 'tx_hash'
    WHEN log_index IS NULL THEN 'log_index'
    WHEN octet_length(token_address) IS DISTINCT FROM 20 THEN 'token_address'
    WHEN octet_length(from_address) IS DISTINCT FROM 20 THEN 'from_address'
    WHEN octet_length(to_address) IS DISTINCT FROM 20 THEN 'to_address'
    WHEN amount_raw IS NULL THEN 'amount_raw'
    WHEN amount_decimals IS NULL THEN 'amount_decimals'
END AS violation
FROM token_transfers
WHERE violation IS NOT NULL
