WITH dated AS (
    SELECT *,
        unnest(generate_series(DATE '2024-06-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS cutoff
    FROM gold_user_metrics
), known AS (
    SELECT *, (quickstart_exposed_at < cutoff) IS TRUE AS shown, EXISTS (
        SELECT 1 FROM silver_marketing_clicks c
        WHERE c.user_id = dated.user_id AND utm_campaign = 'promo_q3' AND clicked_at < cutoff
    ) AS clicked
    FROM dated
    WHERE signup_at < cutoff
)
SELECT cutoff::DATE AS cutoff_date,
    ['control', 'trial_campaign_only', 'quickstart_only', 'quickstart_and_trial']
        [1 + 2 * shown::INT + clicked::INT] AS exposure_group,
    count(*) AS users,
    count(*) FILTER (activated_at < cutoff) AS activated,
    count(*) FILTER (trial_started_at < cutoff) AS trials,
    count(*) FILTER (paid_at < cutoff) AS paid
FROM known
GROUP BY cutoff, shown, clicked
