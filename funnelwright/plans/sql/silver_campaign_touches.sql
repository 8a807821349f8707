WITH histories AS (
    SELECT user_id,
        list_distinct(list(utm_campaign)) AS campaigns,
        first(c ORDER BY
            clicked_at NULLS FIRST, click_id, utm_source NULLS FIRST, utm_campaign NULLS FIRST
        ) AS opener
    FROM silver_marketing_clicks c
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id,
    opener.utm_campaign AS first_utm_campaign,
    opener.utm_source AS first_utm_source,
    opener.clicked_at AS first_click_at,
    list_contains(campaigns, 'new_user')::INT AS touched_new_user,
    list_contains(campaigns, 'retargeting')::INT AS touched_retargeting,
    list_contains(campaigns, 'promo_q3')::INT AS touched_promo_q3,
    list_contains(campaigns, 'summer_sale')::INT AS touched_summer_sale,
    len(campaigns) AS campaigns_touched_count
FROM histories
