SELECT delivered_at, count(*) AS row_count,
    count(*) FILTER (fault LIKE 'missing%') AS missing_id_rows,
    count(*) FILTER (fault NOT LIKE 'missing%') AS bad_time_rows,
    count(*) FILTER (fault IS NULL AND instant < delivered_at - INTERVAL 48 HOUR) AS late_rows,
    count(*) FILTER (fault IS NULL AND instant >= delivered_at - INTERVAL 48 HOUR) AS timely_rows,
    min(instant) FILTER (fault IS NULL) AS oldest_event_ts
FROM judged_events
WHERE delivered_at IS NOT NULL
GROUP BY ALL
