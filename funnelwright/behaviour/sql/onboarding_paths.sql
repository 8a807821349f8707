WITH walks AS (
    SELECT bool_or(event_type = 'complete_quiz') IS TRUE AS activated, array_to_string(
        list(coalesce(event_type, '(none)') ORDER BY event_ts, event_type NULLS FIRST)[:5], ' > '
    ) AS path
    FROM silver_events JOIN first_signups USING (user_id)
    WHERE event_ts >= signup_at
    GROUP BY user_id
)
SELECT path, (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank,
    count(*) AS users, avg(activated::INT) AS activation_rate
FROM walks
GROUP BY path
QUALIFY path_rank <= 50
