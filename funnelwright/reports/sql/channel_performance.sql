SELECT acquisition_channel, count(*) AS users, count(*) / sum(count(*)) OVER () AS user_share,
    avg(activated) AS activation_rate, avg(retained_7d) AS retention_rate,
    avg(started_trial) AS trial_rate, avg(paid) AS paid_rate,
    avg(trial_to_paid) AS trial_to_paid_rate, avg(hours_to_activation) AS mean_hours_to_activation
FROM gold_user_metrics
GROUP BY acquisition_channel
