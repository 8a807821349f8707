SELECT DISTINCT ON (user_id) user_id, exposed_at AS first_exposed_at
FROM silver_feature_flags
WHERE flag_name = 'quickstart'
ORDER BY user_id, exposed_at NULLS LAST
