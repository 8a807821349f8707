SELECT * EXCLUDE (delivered_at) FROM judged_events WHERE delivered_at IS NULL
