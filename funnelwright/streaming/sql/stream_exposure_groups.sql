WITH promo AS (
    SELECT user_id, min(clicked_at) AS first_promo_click_at
    FROM silver_marketing_clicks
    WHERE utm_campaign = 'promo_q3' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, first_exposed_at AS quickstart_exposed_at, first_promo_click_at, CASE
    WHEN promo.user_id IS NULL THEN 'quickstart_only'
    WHEN shown.user_id IS NULL THEN 'trial_campaign_only'
    ELSE 'quickstart_and_trial'
END AS exposure_group
FROM silver_quickstart_exposure shown FULL JOIN promo USING (user_id)
