SELECT event_id, user_id, event_type, moment AS event_ts, session_id, moment::DATE AS event_date
FROM us_dated_events
WHERE fault IS NULL OR fault = 'unreadable_time'
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, event_type, moment ORDER BY event_id, session_id NULLS FIRST
)
