SELECT click_id,
    CASE WHEN trim(user_id, $white_space) <> '' THEN user_id END AS user_id,
    trim(utm_source, $white_space) AS utm_source,
    lower(trim(utm_campaign, $white_space)) AS utm_campaign,
    clicked_at
FROM raw_marketing_clicks
WHERE trim(click_id, $white_space) <> ''
