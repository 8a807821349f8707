WITH aged AS (
    SELECT *, epoch_us(event_ts - signup_at) / 3.6e9 AS hours
    FROM silver_events JOIN first_signups USING (user_id)
)
SELECT user_id,
    min(event_ts) FILTER (event_type = 'complete_quiz') AS activated_at,
    min(event_ts) FILTER (event_type = 'start_trial') AS trial_started_at,
    bool_or(hours > 24 AND hours <= 168)::INT AS retained_7d,
    count(*) FILTER (hours <= 48) AS event_depth_48h,
    max(event_ts) AS last_event_at
FROM aged
WHERE hours >= 0
GROUP BY ALL
