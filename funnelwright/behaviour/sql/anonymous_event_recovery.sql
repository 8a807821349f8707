WITH sessions AS (
    SELECT session_id, list(DISTINCT user_id) AS owners
    FROM raw_events
    WHERE trim(user_id, $white_space) <> ''
    GROUP BY ALL
)
SELECT event_id, event_type, event_ts, session_id, CASE
    WHEN coalesce(trim(session_id, $white_space), '') = '' THEN 'no_session'
    WHEN owners IS NULL THEN 'no_match'
    WHEN len(owners) = 1 THEN 'recovered'
    ELSE 'ambiguous'
END AS outcome, if(outcome = 'recovered', owners[1], NULL) AS recovered_user_id
FROM raw_events LEFT JOIN sessions USING (session_id)
WHERE coalesce(trim(user_id, $white_space), '') = ''
