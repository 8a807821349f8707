WITH tally AS (
    SELECT funnel_anomaly, count(*) AS user_count, (SELECT count(*) FROM gold_user_metrics) AS users
    FROM gold_user_metrics
    GROUP BY funnel_anomaly
)
SELECT 'Funnel Anomaly Check' AS test_name, * EXCLUDE (users),
    ((20000 * user_count + users) // (2 * users)) / 100 AS pct_of_users
FROM tally
