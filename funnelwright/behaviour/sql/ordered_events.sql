SELECT *, row_number() OVER timeline AS place, lag(event_type) OVER timeline AS previous_type,
    epoch_us(event_ts - lag(event_ts) OVER timeline) / 1e6 AS gap_seconds
FROM silver_events
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_type NULLS FIRST)
