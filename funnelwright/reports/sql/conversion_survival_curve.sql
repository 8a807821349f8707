WITH spells AS (
    SELECT exposure_group, (paid_at <= DATE '2025-01-01') IS TRUE AS converts,
        greatest(if(converts, paid_at, DATE '2025-01-01') - signup_date, 0)::INT AS duration
    FROM gold_user_metrics
    WHERE signup_date <= DATE '2025-01-01'
), steps AS (
    SELECT exposure_group, day, count(*) FILTER (duration >= day) AS at_risk,
        count(*) FILTER (duration = day AND converts) AS conversions
    FROM (SELECT DISTINCT exposure_group, duration AS day FROM spells WHERE converts)
    JOIN spells USING (exposure_group)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - conversions / at_risk) OVER (
    PARTITION BY exposure_group ORDER BY day
) AS converted_share
FROM steps
