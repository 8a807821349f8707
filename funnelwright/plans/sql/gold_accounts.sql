-- Each user id once, by its earliest gold row.
SELECT DISTINCT ON (user_id) *
FROM gold_user_metrics
ORDER BY user_id, signup_at NULLS LAST, acquisition_channel, country NULLS FIRST
