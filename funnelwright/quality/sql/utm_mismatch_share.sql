WITH compared AS (
    SELECT lower(trim(utm_source, $white_space)) AS user_source,
        user_source <> lower(click_source) AS differs
    FROM raw_users JOIN presignup_clicks USING (user_id)
    WHERE user_source <> '' AND click_source <> ''
)
SELECT user_source, count(*) AS compared_users, count(*) FILTER (differs) AS mismatched_users,
    avg(differs::INT) AS mismatch_share
FROM compared
GROUP BY ROLLUP (user_source)
HAVING count(*) > 0
