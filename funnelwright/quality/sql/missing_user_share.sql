WITH dated AS (
    SELECT coalesce(trim(user_id, $white_space), '') = '' AS missing, CASE
        WHEN instant > TIMESTAMP '2010-01-01' AND instant <= TIMESTAMP '2025-01-01'
        THEN instant::DATE
    END AS event_date
    FROM exported_events
), scoped AS (
    SELECT if(event_date IS NULL, 'undated', 'day') AS scope, event_date, missing FROM dated
    UNION ALL
    SELECT 'total', NULL, missing FROM dated
)
SELECT scope, event_date, count(*) AS events, count(*) FILTER (missing) AS missing_user_events,
    avg(missing::INT) AS missing_share
FROM scoped
GROUP BY ALL
