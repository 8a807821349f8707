SELECT user_id, min(signup_date) AS signup_at
FROM raw_users
WHERE trim(user_id, $white_space) <> '' AND signup_date IS NOT NULL
GROUP BY user_id
