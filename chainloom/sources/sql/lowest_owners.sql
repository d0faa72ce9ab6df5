-- Each labelled address of the default chain with its lowest owner, which may be null.
SELECT '0x' || lower(hex(address)) AS address, min(account_owner) AS account_owner
FROM owner_labels
WHERE blockchain = 'ethereum'
GROUP BY 1
