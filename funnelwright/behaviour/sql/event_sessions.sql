WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (gap_seconds > 1800) OVER (
        PARTITION BY user_id ORDER BY place
    ) AS session_number
    FROM ordered_events
)
SELECT user_id, session_number, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS events,
    first(event_type ORDER BY place) AS entry_type, last(event_type ORDER BY place) AS exit_type,
    count(DISTINCT session_id) FILTER (trim(session_id, $white_space) <> '') AS client_sessions
FROM numbered
GROUP BY ALL
