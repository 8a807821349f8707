-- The user id of every row of the thirteen tables.
SELECT 'bronze_users' AS table_name, user_id FROM bronze_users
UNION ALL SELECT 'bronze_events', user_id FROM bronze_events
UNION ALL SELECT 'bronze_marketing_clicks', user_id FROM bronze_marketing_clicks
UNION ALL SELECT 'bronze_subscriptions', user_id FROM bronze_subscriptions
UNION ALL SELECT 'bronze_feature_flags', user_id FROM bronze_feature_flags
UNION ALL SELECT 'silver_marketing_clicks', user_id FROM silver_marketing_clicks
UNION ALL SELECT 'silver_feature_flags', user_id FROM silver_feature_flags
UNION ALL SELECT 'silver_events', user_id FROM silver_events
UNION ALL SELECT 'silver_users', user_id FROM silver_users
UNION ALL SELECT 'silver_campaign_touches', user_id FROM silver_campaign_touches
UNION ALL SELECT 'silver_quickstart_exposure', user_id FROM silver_quickstart_exposure
UNION ALL SELECT 'silver_subscriptions', user_id FROM silver_subscriptions
UNION ALL SELECT 'gold_user_metrics', user_id FROM gold_user_metrics
