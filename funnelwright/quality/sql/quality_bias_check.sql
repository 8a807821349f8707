WITH marked AS (
    SELECT metric, success, [
        if(EXISTS (
            SELECT 1 FROM silver_events e WHERE e.user_id = g.user_id AND event_ts < signup_at
        ), 'presignup_events', NULL),
        if(user_id IN (
            SELECT user_id FROM event_quarantine WHERE reason = 'duplicate'
        ), 'duplicate_events', NULL),
        if(has_anomalous_subscription = 1, 'anomalous_subscription', NULL),
        if(acquisition_channel = 'Unknown', 'unknown_channel', NULL)
    ] AS issues
    FROM gold_outcomes g
), grid AS (
    SELECT issue, unnest(['activated', 'retained_7d', 'started_trial', 'paid']) AS metric
    FROM unnest([
        'presignup_events', 'duplicate_events', 'anomalous_subscription', 'unknown_channel', 'any'
    ]) AS names(issue)
), judged AS (
    SELECT issue, metric, success,
        if(issue = 'any', list_count(issues) > 0, list_contains(issues, issue)) IS TRUE AS affected
    FROM grid LEFT JOIN marked USING (metric)
)
SELECT issue, metric, count(*) FILTER (affected) AS affected_users, avg(success) AS rate_all,
    avg(success) FILTER (affected) AS rate_affected,
    avg(success) FILTER (NOT affected) AS rate_unaffected,
    rate_all - rate_unaffected AS bias
FROM judged
GROUP BY issue, metric
