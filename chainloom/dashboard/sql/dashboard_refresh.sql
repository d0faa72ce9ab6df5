-- The row count and total of each panel.
WITH panels (panel, row_count, total) AS (
    SELECT 'daily_volume', count(*), sum(volume_usdc)::VARCHAR FROM {{daily_volume}}
    UNION ALL
    SELECT 'top_senders', count(*), sum(total_sent)::VARCHAR FROM {{top_senders}}
    UNION ALL
    SELECT 'top_labelled_senders', count(*), sum(total_sent)::VARCHAR FROM {{top_labelled_senders}}
    UNION ALL
    SELECT 'daily_active_senders', count(*), sum(daily_active_senders)::VARCHAR
    FROM {{daily_active_senders}}
    UNION ALL
    SELECT 'daily_new_senders', count(*), sum(new_senders_that_day)::VARCHAR
    FROM {{daily_new_senders}}
    UNION ALL
    SELECT 'daily_pair_volume', count(*), sum(volume_usd)::VARCHAR FROM {{daily_pair_volume}}
    UNION ALL
    SELECT 'top_named_traders', count(*), sum(volume_usd)::VARCHAR FROM {{top_named_traders}}
)
SELECT panel, row_count, total::DECIMAL(38, 2) AS total FROM panels
