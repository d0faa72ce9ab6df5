-- The highest block with a header.
SELECT max(block_number) AS head_block FROM {{block_times}}
