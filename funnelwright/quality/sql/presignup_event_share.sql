SELECT event_type, count(*) AS events,
    count(*) FILTER (event_ts < signup_at) AS presignup_events,
    count(DISTINCT user_id) FILTER (event_ts < signup_at) AS presignup_users,
    avg((event_ts < signup_at)::INT) AS presignup_share
FROM silver_events JOIN first_signups USING (user_id)
GROUP BY ALL
