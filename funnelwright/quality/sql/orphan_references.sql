WITH ids(table_name, user_id) AS (
    SELECT 'raw_events', user_id FROM raw_events
    UNION ALL SELECT 'raw_marketing_clicks', user_id FROM raw_marketing_clicks
    UNION ALL SELECT 'raw_subscriptions', user_id FROM raw_subscriptions
    UNION ALL SELECT 'raw_feature_flags', user_id FROM raw_feature_flags
), judged AS (
    SELECT *, coalesce(trim(user_id, $white_space), '') = '' AS blank,
        NOT blank AND (user_id IN (SELECT user_id FROM raw_users)) IS NOT TRUE AS orphan,
        trim(user_id, $white_space) IN (SELECT trim(user_id, $white_space) FROM raw_users) AS near
    FROM ids
), names(table_name) AS (
    VALUES ('raw_events'), ('raw_marketing_clicks'), ('raw_subscriptions'), ('raw_feature_flags')
)
SELECT table_name, count(blank) AS row_count, count(*) FILTER (blank) AS blank_user_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT user_id) FILTER (orphan) AS orphan_users,
    count(*) FILTER (orphan AND near) AS fixable_rows
FROM names LEFT JOIN judged USING (table_name)
GROUP BY ALL
