WITH repairs AS (
    SELECT unnest(['none', 'us_dates', 'event_names', 'session_users', 'all']) AS repair
), owners AS (
    SELECT DISTINCT session_id, recovered_user_id FROM anonymous_event_recovery
), repaired AS (
    SELECT repair,
        if(repair IN ('session_users', 'all') AND fault = 'missing_user_id',
            recovered_user_id, user_id) AS user_id,
        if(repair IN ('event_names', 'all'),
            lower(trim(event_type, $white_space)), event_type) AS name,
        if(repair IN ('us_dates', 'all'), moment, instant) AS happened
    FROM us_dated_events LEFT JOIN owners USING (session_id)
    JOIN repairs ON fault IS DISTINCT FROM 'missing_event_id'
), reached AS (
    SELECT repair,
        count(DISTINCT user_id) FILTER (name = 'complete_quiz') AS activated,
        count(DISTINCT user_id) FILTER (
            happened > signup_at + INTERVAL 24 HOUR AND happened <= signup_at + INTERVAL 168 HOUR
        ) AS retained_7d,
        count(DISTINCT user_id) FILTER (name = 'start_trial') AS started_trial
    FROM repaired JOIN first_signups USING (user_id)
    WHERE happened >= signup_at
    GROUP BY ALL
), cells AS (
    SELECT repair, unnest(['activated', 'retained_7d', 'started_trial']) AS metric,
        ifnull(unnest([activated, retained_7d, started_trial]), 0) AS users,
        (SELECT nullif(count(*), 0) FROM first_signups) AS everyone
    FROM repairs LEFT JOIN reached USING (repair)
)
SELECT repair, metric, users,
    users - max(users) FILTER (repair = 'none') OVER (PARTITION BY metric) AS gained_users,
    users / everyone AS rate, gained_users / everyone AS gain
FROM cells
