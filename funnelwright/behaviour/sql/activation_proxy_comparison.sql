WITH early AS (
    SELECT event_type, list(DISTINCT user_id) AS doers
    FROM silver_events JOIN first_signups USING (user_id)
    WHERE event_type IS NOT NULL AND event_ts BETWEEN signup_at AND signup_at + INTERVAL 24 HOUR
    GROUP BY ALL
), sides AS (
    SELECT event_type, list_contains(doers, user_id) AS did, retained_7d, paid
    FROM early JOIN gold_accounts ON signup_at IS NOT NULL
)
SELECT event_type, count(*) FILTER (did) AS users_with, count(*) FILTER (NOT did) AS users_without,
    avg(retained_7d) FILTER (did) AS retention_with,
    avg(retained_7d) FILTER (NOT did) AS retention_without,
    avg(paid) FILTER (did) AS paid_with, avg(paid) FILTER (NOT did) AS paid_without
FROM sides
GROUP BY ALL
