SELECT exposure_group, measure, count(*) AS users, avg(hours) AS mean_hours,
    quantile_cont(hours, 0.25) AS p25, quantile_cont(hours, 0.5) AS p50,
    quantile_cont(hours, 0.75) AS p75, quantile_cont(hours, 0.95) AS p95
FROM gold_user_metrics
UNPIVOT (hours FOR measure IN (hours_to_activation, hours_exposure_to_activation))
GROUP BY ALL
