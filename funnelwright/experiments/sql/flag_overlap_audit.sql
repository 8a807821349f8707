WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY exposure_group) AS group_users FROM gold_accounts
)
SELECT exposure_group, flag_name, group_users, count(DISTINCT user_id) AS flagged_users,
    count(DISTINCT user_id) FILTER (exposed_at <= signup_at + INTERVAL 168 HOUR)
        AS first_week_users,
    first_week_users / group_users AS first_week_share
FROM members JOIN silver_feature_flags USING (user_id)
WHERE flag_name NOT IN ('', 'quickstart')
GROUP BY exposure_group, flag_name, group_users
