WITH payers AS (
    SELECT exposure_group, (period_end < DATE '2025-01-01') IS TRUE AS lapsed,
        (if(lapsed, period_end, DATE '2025-01-01') - period_start + 1)::INT AS day
    FROM subscription_periods JOIN gold_accounts USING (user_id)
    WHERE gap_days IS NULL AND period_start <= DATE '2025-01-01'
), steps AS (
    SELECT exposure_group, day, (
        SELECT count(*) FROM payers later
        WHERE later.exposure_group = p.exposure_group AND later.day >= p.day
    ) AS at_risk, count(*) AS lapses
    FROM payers p
    WHERE lapsed
    GROUP BY exposure_group, day
)
SELECT *,
    product(1 - lapses / at_risk) OVER (PARTITION BY exposure_group ORDER BY day) AS paying_share
FROM steps
