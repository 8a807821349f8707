SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS events,
    count(DISTINCT user_id) AS users
FROM silver_events
GROUP BY ALL
