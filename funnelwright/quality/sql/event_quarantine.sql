SELECT event_id, user_id, event_type, event_ts, session_id, coalesce(fault, 'duplicate') AS reason
FROM exported_events
QUALIFY fault IS NOT NULL OR 1 < row_number() OVER (
    PARTITION BY fault, user_id, event_type, instant
    ORDER BY event_id, session_id NULLS FIRST, event_ts
)
