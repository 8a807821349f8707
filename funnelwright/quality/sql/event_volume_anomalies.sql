WITH daily AS (
    SELECT event_date, count(event_id) AS events
    FROM event_calendar LEFT JOIN silver_events USING (event_date)
    GROUP BY ALL
), compared AS (
    SELECT today.event_date, today.events,
        if(count(past.events) = 28, avg(past.events), NULL) AS baseline_mean,
        if(count(past.events) = 28, stddev_samp(past.events), NULL) AS baseline_stddev
    FROM daily today LEFT JOIN daily past ON today.event_date - past.event_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, (events - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    (abs(z_score) > 3) IS TRUE AS is_anomaly
FROM compared
