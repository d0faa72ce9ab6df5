-- The weekly cohorts of the default token's senders, and their later activity.
WITH weeks AS (
    SELECT from_address, date_trunc('week', day)::DATE AS week,
        min(week) OVER (PARTITION BY from_address) AS cohort_week
    FROM {{provider_token_transfers}}
    WHERE blockchain = 'ethereum' AND from_address IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT from_address) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT from_address) AS active_senders, cohort_size,
    active_senders / cohort_size AS retention
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
