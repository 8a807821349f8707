SELECT 'orphan_events' AS metric, count(*) AS value
FROM silver_events ANTI JOIN silver_users USING (user_id)
UNION ALL
SELECT 'null_user_events', count(*)
FROM raw_events WHERE coalesce(trim(user_id, $white_space), '') = ''
UNION ALL
SELECT 'events_before_signup', count(*) FILTER (event_ts < signup_at)
FROM silver_events JOIN silver_users USING (user_id)
UNION ALL
SELECT 'flag_exposures_before_signup', count(*) FILTER (exposed_at < signup_at)
FROM silver_feature_flags JOIN silver_users USING (user_id)
UNION ALL
SELECT 'subscription_anomalies', count(*) FILTER (start_date < signup_date)
FROM silver_subscriptions JOIN silver_users USING (user_id)
UNION ALL
SELECT 'duplicate_event_rows', nullif(count(*) - count(DISTINCT (user_id, event_type, event_ts)), 0)
FROM silver_events
UNION ALL
SELECT 'unlinked_marketing_clicks', count(*) - count(user_id) FROM silver_marketing_clicks
UNION ALL
SELECT 'origin_' || utm_source_origin, count(*) FROM silver_users GROUP BY ALL
