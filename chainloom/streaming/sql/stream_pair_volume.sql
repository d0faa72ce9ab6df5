-- Each pair's distinct trades in 24-hour periods that start every six hours.
WITH trades AS (
    SELECT DISTINCT * FROM dex_trades
    WHERE blockchain = 'ethereum' AND project = 'uniswap' AND len(split(token_pair, '-')) = 2
), periods AS (
    SELECT array_to_string(list_sort(split(token_pair, '-')), '-') AS pair, amount_usd,
        to_timestamp((floor(epoch(block_time) / 21600) - unnest(range(4))) * 21600) AS period_start
    FROM trades
)
SELECT pair, period_start, count(*) AS trades, sum(amount_usd) AS volume_usd
FROM periods
GROUP BY pair, period_start
