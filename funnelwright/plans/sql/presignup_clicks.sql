SELECT DISTINCT ON (user_id) user_id, utm_source AS click_source, clicked_at
FROM silver_marketing_clicks c
WHERE EXISTS (
    SELECT 1 FROM raw_users u WHERE u.user_id = c.user_id AND u.signup_date >= c.clicked_at
)
ORDER BY user_id, clicked_at, click_id, utm_source NULLS FIRST
