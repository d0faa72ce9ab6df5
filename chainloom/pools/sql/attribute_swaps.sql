-- Each stored swap with the trader, name and USD value of its trade.
WITH trades AS (
    SELECT * FROM {{provider_trades}}
    WHERE blockchain = 'ethereum'
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash, log_index ORDER BY amount_usd DESC NULLS LAST, tx_from NULLS LAST
    ) = 1
)
SELECT tx_hash, log_index, pool_address, project IS NOT NULL AS matched, tx_from, name, amount_usd
FROM {{stored_swaps}}
LEFT JOIN trades USING (tx_hash, log_index)
LEFT JOIN {{lowest_names}} ON address = tx_from
