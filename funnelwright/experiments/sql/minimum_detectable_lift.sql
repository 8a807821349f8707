WITH cells AS (
    SELECT exposure_group, acquisition_channel, metric, count(*) AS n, sum(success) AS x
    FROM gold_outcomes
    GROUP BY ALL
), paired AS (
    SELECT g.exposure_group, acquisition_channel, metric, g.n AS users, c.n AS control_users,
        g.x / g.n - c.x / c.n AS lift, (g.x + c.x) / (g.n + c.n) AS p
    FROM cells g JOIN cells c USING (acquisition_channel, metric)
    WHERE g.exposure_group <> 'control' AND c.exposure_group = 'control'
)
SELECT * EXCLUDE (p),
    nullif(2.8 * sqrt(p * (1 - p) * (1 / users + 1 / control_users)), 0) AS detectable_lift
FROM paired
