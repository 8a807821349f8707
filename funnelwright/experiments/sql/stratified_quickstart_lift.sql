WITH lifts AS (
    SELECT metric, grouping(country) = 0 AS is_stratum, count(*) AS size,
        avg(success) FILTER (quickstart_exposed = 1)
            - avg(success) FILTER (quickstart_exposed = 0) AS lift
    FROM gold_outcomes
    GROUP BY GROUPING SETS (
        (metric), (metric, acquisition_channel, country, trial_campaign_exposed)
    )
    HAVING lift IS NOT NULL
)
SELECT metric, max(lift) FILTER (NOT is_stratum) AS crude_lift,
    sum(lift * size) FILTER (is_stratum) / sum(size) FILTER (is_stratum) AS adjusted_lift,
    count(*) FILTER (is_stratum) AS strata,
    coalesce(sum(size) FILTER (is_stratum), 0)::BIGINT AS users_covered
FROM unnest(['activated', 'retained_7d', 'started_trial', 'paid']) AS names(metric)
LEFT JOIN lifts USING (metric)
GROUP BY ALL
