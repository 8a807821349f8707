SELECT c.event_date,
    count(DISTINCT user_id) FILTER (a.event_date = c.event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (a.event_date > c.event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM event_calendar c
LEFT JOIN (SELECT DISTINCT user_id, event_date FROM silver_events) a
    ON a.event_date BETWEEN c.event_date - 27 AND c.event_date
GROUP BY c.event_date
