WITH dated AS (
    SELECT *, coalesce(end_date, DATE '9999-12-31') AS last_day,
        unnest(generate_series(DATE '2024-05-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
            AS month
    FROM subscription_terms
), users AS (
    SELECT last_day(month) AS month_end, currency, user_id,
        sum(amount) FILTER (last_day(month) BETWEEN start_date AND last_day) AS present,
        sum(amount) FILTER (month - 1 BETWEEN start_date AND last_day) AS past
    FROM dated
    GROUP BY ALL
)
SELECT month_end, currency, count(present) AS subscribers, coalesce(sum(present), 0) AS revenue,
    coalesce(sum(present) FILTER (past IS NULL), 0) AS new_revenue,
    coalesce(sum(past) FILTER (present IS NULL), 0) AS lost_revenue,
    coalesce(sum(present - past), 0) AS net_change
FROM users
WHERE coalesce(present, past) IS NOT NULL
GROUP BY ALL
