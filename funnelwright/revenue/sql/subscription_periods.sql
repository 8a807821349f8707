WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS last_day
    FROM subscription_terms
    WHERE start_date <= last_day
), openers AS (
    SELECT DISTINCT user_id, start_date AS period_start
    FROM terms t
    WHERE NOT EXISTS (
        SELECT 1 FROM terms earlier
        WHERE earlier.user_id = t.user_id
            AND t.start_date - 1 BETWEEN earlier.start_date AND earlier.last_day
    )
), periods AS (
    SELECT t.user_id, period_start, nullif(max(last_day), DATE 'infinity') AS period_end,
        count(*) AS terms
    FROM terms t ASOF JOIN openers o ON t.user_id = o.user_id AND start_date >= period_start
    GROUP BY ALL
)
SELECT *, (
    period_start - lag(period_end) OVER (PARTITION BY user_id ORDER BY period_start) - 1
)::INT AS gap_days
FROM periods
