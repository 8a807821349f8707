WITH widths(table_name, column_count) AS (
    VALUES ('bronze_users', 9),
        ('bronze_events', 6),
        ('bronze_marketing_clicks', 6),
        ('bronze_subscriptions', 9),
        ('bronze_feature_flags', 4),
        ('silver_marketing_clicks', 5),
        ('silver_feature_flags', 3),
        ('silver_events', 6),
        ('silver_users', 10),
        ('silver_campaign_touches', 9),
        ('silver_quickstart_exposure', 2),
        ('silver_subscriptions', 9),
        ('gold_user_metrics', 30)
), published AS (
    SELECT table_name, user_id, NULL AS activated FROM layer_user_ids
    WHERE table_name NOT IN ('silver_events', 'gold_user_metrics')
    UNION ALL SELECT 'silver_events', user_id, NULL FROM silver_events_merge
    UNION ALL SELECT 'gold_user_metrics', user_id, activated FROM gold_incremental_refresh
)
SELECT table_name, count(published.table_name) AS row_count, count(DISTINCT user_id) AS user_ids,
    column_count,
    if(table_name = 'gold_user_metrics', count(*) FILTER (activated = 1), NULL) AS activated_rows
FROM widths LEFT JOIN published USING (table_name)
GROUP BY table_name, column_count
