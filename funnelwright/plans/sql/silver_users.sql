WITH registered AS (
    SELECT * RENAME (signup_date AS signup_at),
        nullif(trim(utm_source, $white_space), '') AS own_source,
        trim(raw_country, $white_space) AS place
    FROM raw_users
    WHERE trim(user_id, $white_space) <> ''
)
SELECT user_id,
    lower(trim(email, $white_space)) AS email,
    signup_at,
    signup_at::DATE AS signup_date,
    (signup_at::DATE - dayofweek(signup_at)::INT)::TIMESTAMP AS signup_week,
    coalesce(own_source, click_source, 'Unknown') AS utm_source,
    if(own_source IS NOT NULL, 'user_table',
        if(click_source IS NOT NULL, 'marketing_click_backfill', 'unknown')) AS utm_source_origin,
    lifecycle_stage,
    coalesce(name, place) AS country,
    external_id
FROM registered
LEFT JOIN presignup_clicks USING (user_id)
LEFT JOIN country_names ON list_contains(spellings, lower(place))
