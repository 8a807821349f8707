-- Each gold row once per outcome.
SELECT *,
    unnest(['activated', 'retained_7d', 'started_trial', 'paid']) AS metric,
    unnest([activated, retained_7d, started_trial, paid]) AS success
FROM gold_user_metrics
