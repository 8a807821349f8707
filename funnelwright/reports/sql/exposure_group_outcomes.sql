WITH rates AS (
    SELECT exposure_group, count(*) AS users,
        avg(activated) AS activation_rate, avg(retained_7d) AS retention_rate,
        avg(started_trial) AS trial_rate, avg(paid) AS paid_rate
    FROM gold_user_metrics
    GROUP BY ALL
)
SELECT g.*,
    g.activation_rate - c.activation_rate AS activation_lift,
    g.retention_rate - c.retention_rate AS retention_lift,
    g.trial_rate - c.trial_rate AS trial_lift,
    g.paid_rate - c.paid_rate AS paid_lift
FROM rates g LEFT JOIN rates c ON c.exposure_group = 'control'
