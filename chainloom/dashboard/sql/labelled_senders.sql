-- The default token's recent senders, with every transfer paired with every label.
SELECT from_address AS sender, blockchain, account_owner, contract_name,
    count(*) AS tx_count, sum(amount_raw) AS total_sent
FROM {{provider_token_transfers}}
JOIN (SELECT *, '0x' || lower(hex(address)) AS from_address FROM owner_labels)
    USING (from_address, blockchain)
WHERE blockchain = 'ethereum' AND day >= DATE '2025-11-25' AND block_month >= DATE '2025-11-01'
GROUP BY ALL
