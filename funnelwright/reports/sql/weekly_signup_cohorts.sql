SELECT signup_week, count(*) AS users,
    avg(activated) AS activation_rate, avg(retained_7d) AS retention_rate,
    avg(started_trial) AS trial_rate, avg(paid) AS paid_rate,
    avg(event_depth_48h) AS mean_event_depth_48h
FROM gold_user_metrics
GROUP BY ALL
