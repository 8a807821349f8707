SELECT trial_campaign_exposed, count(*) AS users,
    avg(activated) AS activation_rate, avg(retained_7d) AS retention_rate,
    avg(started_trial) AS trial_rate, avg(paid) AS paid_rate,
    count(*) FILTER (started_trial = 1) AS trial_starters,
    avg(paid) FILTER (started_trial = 1) AS trial_to_paid_rate
FROM gold_user_metrics
GROUP BY ALL
