WITH channels AS (
    SELECT DISTINCT ON (user_id) user_id, utm_source AS acquisition_channel
    FROM silver_users
    ORDER BY user_id, signup_at NULLS LAST, utm_source
)
SELECT acquisition_channel, count(DISTINCT user_id) AS payers, count(*) AS terms,
    count(*) - count(usd) AS unconverted_terms, coalesce(sum(usd), 0) AS booked_usd
FROM terms_in_dollars JOIN channels USING (user_id)
GROUP BY ALL
