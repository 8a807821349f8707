WITH cells(table_name, column_name, value) AS (
    SELECT 'raw_users', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_users)
        UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'raw_events', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_events)
        UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'raw_marketing_clicks', *
        FROM (SELECT COLUMNS(*)::TEXT FROM raw_marketing_clicks)
        UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'raw_subscriptions', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_subscriptions)
        UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'raw_feature_flags', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_feature_flags)
        UNPIVOT INCLUDE NULLS (value FOR name IN (*))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (
        'raw_users', 'raw_events', 'raw_marketing_clicks', 'raw_subscriptions', 'raw_feature_flags'
    )
)
SELECT table_name, column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (trim(value, $white_space) = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(value, $white_space) NOT IN ('', value)), NULL)
        AS padded_count,
    if(is_text, max(length(value)), NULL) AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
