WITH levels AS (
    SELECT exposure_group, unnest(['channel', 'country', 'signup_month']) AS covariate,
        unnest([acquisition_channel, country, strftime(signup_date, '%Y-%m')]) AS level
    FROM gold_user_metrics
), sizes AS (
    SELECT exposure_group, count(*) AS size FROM gold_user_metrics GROUP BY ALL
), shares AS (
    SELECT g.exposure_group, covariate, level,
        count(*) FILTER (l.exposure_group <> 'control') / g.size AS a,
        count(*) FILTER (l.exposure_group = 'control') / c.size AS b
    FROM sizes g
    JOIN sizes c ON c.exposure_group = 'control' AND g.exposure_group <> 'control'
    JOIN levels l ON l.exposure_group IN (g.exposure_group, 'control')
    GROUP BY g.exposure_group, covariate, level, g.size, c.size
)
SELECT exposure_group, covariate, level, a AS group_share, b AS control_share,
    (a - b) / nullif(sqrt((a * (1 - a) + b * (1 - b)) / 2), 0) AS standardised_difference
FROM shares
