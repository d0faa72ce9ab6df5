-- The totals of the default token's labelled senders.
SELECT * FROM {{labelled_senders}}
