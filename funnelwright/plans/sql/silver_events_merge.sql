WITH merged AS (
    SELECT event_id, user_id, event_type, instant AS event_ts, session_id,
        instant::DATE AS event_date
    FROM judged_events
    WHERE fault IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, event_type, instant ORDER BY event_id, session_id NULLS FIRST
    )
)
SELECT m.*, CASE
    WHEN s.event_id IS NULL THEN 'inserted'
    WHEN s.event_id <> m.event_id OR s.session_id IS DISTINCT FROM m.session_id THEN 'updated'
    ELSE 'unchanged'
END AS change
FROM merged m
LEFT JOIN silver_events s
    ON s.user_id = m.user_id AND s.event_ts = m.event_ts
    AND s.event_type IS NOT DISTINCT FROM m.event_type
