SELECT click_id, user_id, utm_campaign, clicked_at, min(event_ts) AS trial_started_at,
    min(date_sub('hour', clicked_at, event_ts)) AS hours_to_trial
FROM silver_marketing_clicks JOIN silver_events USING (user_id)
WHERE event_type = 'start_trial' AND event_ts BETWEEN clicked_at AND clicked_at + INTERVAL 168 HOUR
GROUP BY ALL
