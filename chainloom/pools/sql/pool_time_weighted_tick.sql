-- Each pool's daily mean tick, weighted by the overlap of each tick's time with the day.
WITH holds AS (
    SELECT pool_address, day, tick, epoch_us(block_time) AS since,
        lead(epoch_us(block_time), 1, epoch_us(day + 1)) OVER (
            PARTITION BY pool_address ORDER BY block_time, block_number, log_index, tx_hash
        ) AS till
    FROM {{stored_swaps}}
), calendar AS (
    SELECT pool_address, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM holds
    GROUP BY pool_address
), shares AS (
    SELECT calendar.*, tick, holds.day = calendar.day AS is_own,
        least(till, epoch_us(calendar.day + 1)) - greatest(since, epoch_us(calendar.day)) AS held
    FROM calendar
    JOIN holds USING (pool_address)
    WHERE holds.day <= calendar.day AND till >= epoch_us(calendar.day)
)
SELECT pool_address, day, sum(tick::HUGEINT * held) / sum(held) AS mean_tick,
    count(*) FILTER (is_own) AS swaps
FROM shares
GROUP BY pool_address, day
