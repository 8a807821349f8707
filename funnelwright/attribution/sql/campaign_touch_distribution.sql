WITH touches AS (
    SELECT 'first_touch' AS model, first_utm_campaign AS campaign, 1 AS touched
    FROM gold_user_metrics
    UNION ALL
    SELECT 'any_touch', unnest(['new_user', 'retargeting', 'promo_q3', 'summer_sale']),
        unnest([touched_new_user, touched_retargeting, touched_promo_q3, touched_summer_sale])
    FROM gold_user_metrics
)
SELECT model, campaign, sum(touched)::BIGINT AS users,
    sum(touched) / (SELECT count(*) FROM gold_user_metrics) AS user_share
FROM touches
GROUP BY model, campaign
