WITH marked AS (
    SELECT *, unnest([0, 1, 6, 24, 72]) AS landmark_hours
    FROM gold_user_metrics
    WHERE NOT (quickstart_exposed = 1 AND quickstart_exposed_at IS NULL)
), waiting AS (
    SELECT landmark_hours, signup_at + to_hours(landmark_hours) AS landmark,
        (quickstart_exposed_at <= landmark) IS TRUE AS shown,
        ((activated_at <= landmark + INTERVAL 7 DAY) IS TRUE)::INT AS success
    FROM marked
    WHERE landmark <= TIMESTAMP '2024-12-25' AND (activated_at <= landmark) IS NOT TRUE
)
SELECT landmark_hours,
    count(*) FILTER (shown) AS exposed_users, count(*) FILTER (NOT shown) AS unexposed_users,
    avg(success) FILTER (shown) AS exposed_rate, avg(success) FILTER (NOT shown) AS unexposed_rate,
    exposed_rate - unexposed_rate AS lift
FROM waiting
GROUP BY landmark_hours
