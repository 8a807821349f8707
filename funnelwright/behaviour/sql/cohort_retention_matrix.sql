WITH members AS (
    SELECT *, (signup_at::DATE - dayofweek(signup_at)::INT)::TIMESTAMP AS signup_week,
        count(*) OVER (PARTITION BY signup_week) AS cohort_users
    FROM first_signups
)
SELECT signup_week, (date_sub('hour', signup_at, event_ts) // 168)::INT AS week_number,
    cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention_rate
FROM silver_events JOIN members USING (user_id)
WHERE event_ts >= signup_at
GROUP BY signup_week, week_number, cohort_users
