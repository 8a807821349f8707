WITH weeks AS (
    SELECT DISTINCT event_date - dayofweek(event_date)::INT AS week_start FROM event_calendar
), histories AS (
    SELECT list(DISTINCT event_date - dayofweek(event_date)::INT) AS active
    FROM silver_events
    GROUP BY user_id
), states AS (
    SELECT week_start, list_contains(active, week_start) AS this_week,
        list_contains(active, week_start - 7) AS last_week, list_min(active) = week_start AS is_new
    FROM weeks JOIN histories ON list_min(active) <= week_start
)
SELECT week_start, count(*) FILTER (this_week) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (this_week AND last_week) AS retained_users,
    count(*) FILTER (this_week AND NOT last_week AND NOT is_new) AS returning_users,
    count(*) FILTER (last_week AND NOT this_week) AS lapsed_users
FROM states
GROUP BY ALL
