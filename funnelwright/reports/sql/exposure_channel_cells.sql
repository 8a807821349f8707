SELECT exposure_group, acquisition_channel, count(*) AS users,
    avg(activated) AS activation_rate, avg(retained_7d) AS retention_rate,
    avg(started_trial) AS trial_rate, avg(paid) AS paid_rate,
    count(*) < 30 AS small_sample
FROM gold_user_metrics
GROUP BY CUBE (exposure_group, acquisition_channel)
HAVING count(*) > 0
