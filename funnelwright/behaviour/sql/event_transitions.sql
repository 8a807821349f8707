SELECT previous_type AS from_type, event_type AS to_type, count(*) AS transitions,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_type) AS probability,
    avg(gap_seconds) AS mean_gap_seconds
FROM ordered_events
WHERE gap_seconds <= 1800
GROUP BY previous_type, event_type
