SELECT event_id, user_id, event_type, instant AS event_ts, session_id, instant::DATE AS event_date
FROM exported_events
WHERE fault IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, event_type, instant ORDER BY event_id, session_id NULLS FIRST
)
