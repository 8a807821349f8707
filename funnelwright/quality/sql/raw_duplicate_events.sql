WITH copies AS (
    SELECT event_type, count(*) AS size, count(DISTINCT [session_id]) AS sessions
    FROM exported_events
    WHERE fault IS NULL
    GROUP BY user_id, event_type, instant
)
SELECT event_type, sum(size)::BIGINT AS valid_rows, count(*) FILTER (size > 1) AS duplicate_groups,
    sum(size - 1)::BIGINT AS surplus_rows, count(*) FILTER (sessions > 1) AS unstable_session_groups
FROM copies
GROUP BY ALL
