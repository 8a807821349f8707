SELECT DISTINCT * EXCLUDE (is_anomalous) FROM silver_subscriptions
WHERE trim(user_id, $white_space) <> ''
