SELECT user_id, min(start_date) AS paid_at, 1 - min(is_anomalous) AS clean_paid,
    min(start_date) FILTER (is_anomalous = 0) AS clean_paid_at,
    sum(is_anomalous)::BIGINT AS excluded_rows
FROM silver_subscriptions
WHERE trim(user_id, $white_space) <> ''
GROUP BY ALL
