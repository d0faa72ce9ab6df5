-- The default token's 30 largest labelled senders.
SELECT * FROM {{labelled_senders}}
ORDER BY total_sent DESC NULLS LAST, sender, account_owner NULLS LAST, contract_name NULLS LAST
LIMIT 30
