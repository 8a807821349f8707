WITH tried AS (
    SELECT *, (
        SELECT min(event_ts) FROM silver_events e
        WHERE e.user_id = g.user_id AND event_type = 'start_trial' AND event_ts >= activated_at
    ) AS tried_at
    FROM gold_accounts g
    WHERE signup_at IS NOT NULL
), steps AS (
    SELECT exposure_group, unnest([1, 2, 3, 4]) AS step,
        unnest(['signup', 'activation', 'trial', 'paid']) AS step_name,
        unnest([true, activated_at IS NOT NULL, tried_at IS NOT NULL, EXISTS (
            SELECT 1 FROM silver_subscriptions s
            WHERE s.user_id = tried.user_id AND start_date >= tried_at::DATE
        )]) AS reached
    FROM tried
), counted AS (
    SELECT exposure_group, step, step_name, count(*) FILTER (reached) AS users
    FROM steps
    GROUP BY ALL
)
SELECT *,
    users / nullif(lag(users) OVER (PARTITION BY exposure_group ORDER BY step), 0) AS step_rate
FROM counted
