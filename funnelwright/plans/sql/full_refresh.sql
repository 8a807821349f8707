SELECT 'bronze_users' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM bronze_users
UNION ALL SELECT 'bronze_events', 'bronze', count(*) FROM bronze_events
UNION ALL SELECT 'bronze_marketing_clicks', 'bronze', count(*) FROM bronze_marketing_clicks
UNION ALL SELECT 'bronze_subscriptions', 'bronze', count(*) FROM bronze_subscriptions
UNION ALL SELECT 'bronze_feature_flags', 'bronze', count(*) FROM bronze_feature_flags
UNION ALL SELECT 'silver_marketing_clicks', 'silver', count(*) FROM silver_marketing_clicks
UNION ALL SELECT 'silver_users', 'silver', count(*) FROM silver_users
UNION ALL SELECT 'silver_events', 'silver', count(*) FROM silver_events
UNION ALL SELECT 'silver_feature_flags', 'silver', count(*) FROM silver_feature_flags
UNION ALL SELECT 'silver_quickstart_exposure', 'silver', count(*) FROM silver_quickstart_exposure
UNION ALL SELECT 'silver_subscriptions', 'silver', count(*) FROM silver_subscriptions
UNION ALL SELECT 'silver_campaign_touches', 'silver', count(*) FROM silver_campaign_touches
UNION ALL SELECT 'gold_user_metrics', 'gold', count(*) FROM gold_user_metrics
