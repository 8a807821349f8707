WITH renamed AS (
    SELECT * REPLACE (lower(trim(event_type, $white_space)) AS event_type) FROM silver_events
)
SELECT * FROM renamed
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, event_type, event_ts ORDER BY event_id, session_id NULLS FIRST
)
