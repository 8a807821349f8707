WITH rates AS (
    SELECT exposure_group, metric, count(*) AS n, avg(success) AS p FROM gold_outcomes GROUP BY ALL
), pairs AS (
    SELECT g.exposure_group, metric, g.n AS users, c.n AS control_users, g.p AS rate,
        c.p AS control_rate, g.p - c.p AS lift,
        1.96 * sqrt(g.p * (1 - g.p) / g.n + c.p * (1 - c.p) / c.n) AS margin,
        round(g.p * g.n + c.p * c.n) / (g.n + c.n) AS pooled
    FROM rates g JOIN rates c USING (metric)
    WHERE c.exposure_group = 'control' AND g.exposure_group <> 'control'
)
SELECT * EXCLUDE (margin, pooled), lift - margin AS ci_low, lift + margin AS ci_high,
    lift / nullif(sqrt(pooled * (1 - pooled) * (1 / users + 1 / control_users)), 0) AS z_score,
    (abs(z_score) > 1.96) IS TRUE AS significant
FROM pairs
