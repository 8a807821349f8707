-- The gold table in three editions: from the exports, with the deliveries merged in, and from the
-- exports under all cleaning options.
WITH history AS (
    SELECT 'standard' AS edition, user_id, event_type, event_ts FROM silver_events
    UNION ALL
    SELECT 'with_deliveries', user_id, event_type, event_ts FROM silver_events_merge
    UNION ALL
    SELECT DISTINCT 'with_options', user_id, lower(trim(event_type, $white_space)), event_ts
    FROM silver_events_us_dates
), aged AS (
    SELECT history.*, epoch_us(event_ts - signup_at) / 3.6e9 AS hours
    FROM history JOIN silver_users USING (user_id)
), reached AS (
    SELECT edition, user_id,
        min(event_ts) FILTER (event_type = 'complete_quiz') AS activated_at,
        min(event_ts) FILTER (event_type = 'start_trial') AS trial_started_at,
        bool_or(hours > 24 AND hours <= 168) AS came_back,
        count(*) FILTER (hours <= 48) AS early_events
    FROM aged
    WHERE hours >= 0
    GROUP BY ALL
), editions AS (
    SELECT unnest(['standard', 'with_deliveries', 'with_options']) AS edition
), billed AS (
    SELECT edition, user_id, min(start_date) AS paid_at
    FROM silver_subscriptions, editions
    WHERE edition <> 'with_options' OR (is_anomalous = 0 AND (end_date < start_date) IS NOT TRUE)
    GROUP BY ALL
), flagged AS (
    SELECT user_id, max(is_anomalous) AS has_anomalous_subscription
    FROM silver_subscriptions
    GROUP BY ALL
)
SELECT edition, user_id, signup_at, signup_date, signup_week, country,
    utm_source AS acquisition_channel,
    (shown.user_id IS NOT NULL)::INT AS quickstart_exposed,
    first_exposed_at AS quickstart_exposed_at,
    ifnull(first_utm_campaign, 'unknown') AS first_utm_campaign,
    ifnull(COLUMNS('touched_'), 0),
    ifnull(touched_promo_q3, 0) AS trial_campaign_exposed,
    CASE
        WHEN quickstart_exposed AND trial_campaign_exposed THEN 'quickstart_and_trial'
        WHEN quickstart_exposed THEN 'quickstart_only'
        WHEN trial_campaign_exposed THEN 'trial_campaign_only'
        ELSE 'control'
    END AS exposure_group,
    (activated_at IS NOT NULL)::INT AS activated,
    activated_at,
    date_sub('hour', signup_at, activated_at) AS hours_to_activation,
    date_sub('day', signup_at, activated_at) AS days_to_activation,
    date_sub('hour', first_exposed_at, activated_at) AS hours_exposure_to_activation,
    (came_back IS TRUE)::INT AS retained_7d,
    ifnull(early_events, 0) AS event_depth_48h,
    (trial_started_at IS NOT NULL)::INT AS started_trial,
    trial_started_at,
    (billed.user_id IS NOT NULL)::INT AS paid,
    paid_at,
    has_anomalous_subscription,
    if(started_trial = 1, paid, NULL) AS trial_to_paid,
    CASE
        WHEN paid AND NOT activated THEN 'paid_without_activation'
        WHEN started_trial AND NOT activated THEN 'trial_without_activation'
    END AS funnel_anomaly
FROM (SELECT * FROM silver_users, editions)
LEFT JOIN reached USING (edition, user_id)
LEFT JOIN billed USING (edition, user_id)
LEFT JOIN flagged USING (user_id)
LEFT JOIN silver_quickstart_exposure shown USING (user_id)
LEFT JOIN silver_campaign_touches USING (user_id)
