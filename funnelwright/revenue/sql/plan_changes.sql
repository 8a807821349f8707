WITH dearest AS (
    SELECT DISTINCT ON (user_id, start_date) user_id, start_date, plan, usd
    FROM terms_in_dollars
    WHERE plan <> '' AND start_date IS NOT NULL
    ORDER BY user_id, start_date, usd DESC NULLS LAST, plan DESC
), steps AS (
    SELECT user_id, plan AS from_plan, lead(plan) OVER later AS to_plan,
        lead(usd) OVER later - usd AS difference
    FROM dearest
    WINDOW later AS (PARTITION BY user_id ORDER BY start_date)
)
SELECT from_plan, to_plan, count(*) AS moves, count(DISTINCT user_id) AS users,
    avg(difference) AS mean_usd_change
FROM steps
WHERE to_plan IS NOT NULL
GROUP BY ALL
