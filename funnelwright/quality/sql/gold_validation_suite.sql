WITH evidence AS (
    SELECT (SELECT count(*) FROM silver_users) AS silver_users, count(*) AS gold_users,
        min(activated) AS min_activated, max(activated) AS max_activated,
        min(retained_7d) AS min_retained, max(retained_7d) AS max_retained,
        min(paid) AS min_paid, max(paid) AS max_paid,
        sum((user_id IS NULL)::INT) AS null_user_id,
        sum((activated IS NULL)::INT) AS null_activated,
        sum((retained_7d IS NULL)::INT) AS null_retained,
        sum((paid IS NULL)::INT) AS null_paid,
        count(*) AS total_signups, sum(activated) AS activated, sum(started_trial) AS trials,
        sum(paid) AS paid,
        count(DISTINCT quickstart_exposed) AS distinct_values,
        min(quickstart_exposed) AS min_value, max(quickstart_exposed) AS max_value,
        count(*) AS total_rows, count(DISTINCT user_id) AS distinct_users,
        min(hours_to_activation) AS min_hours, max(hours_to_activation) AS max_hours,
        min(event_depth_48h) AS min_depth, max(event_depth_48h) AS max_depth
    FROM gold_user_metrics
), figures AS (
    SELECT * FROM (SELECT COLUMNS(*)::BIGINT FROM evidence)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
), verdicts AS (
    SELECT checks.* FROM evidence, (VALUES
        ('Row Count Check', ['silver_users', 'gold_users'], silver_users = gold_users, 'FAIL'),
        ('Metric Range Check',
            ['min_activated', 'max_activated', 'min_retained', 'max_retained',
                'min_paid', 'max_paid'],
            least(min_activated, min_retained, min_paid) >= 0
                AND greatest(max_activated, max_retained, max_paid) <= 1,
            'FAIL'),
        ('NULL Check - Key Columns',
            ['null_user_id', 'null_activated', 'null_retained', 'null_paid'],
            ifnull(null_user_id + null_activated + null_retained + null_paid, 0) = 0,
            'FAIL'),
        ('Funnel Monotonicity Check', ['total_signups', 'activated', 'trials', 'paid'],
            total_signups >= activated AND activated >= trials AND trials >= paid,
            'CHECK — Users may skip steps (non-linear funnel)'),
        ('QuickStart Binary Check', ['distinct_values', 'min_value', 'max_value'],
            min_value >= 0 AND max_value <= 1,
            'FAIL'),
        ('Duplicate User Check', ['total_rows', 'distinct_users'],
            total_rows = distinct_users,
            'FAIL'),
        ('Activation Timing Check', ['min_hours', 'max_hours'],
            ifnull(min_hours, 0) >= 0,
            'FAIL (Negative activation times detected)'),
        ('Event Depth Check', ['min_depth', 'max_depth'], min_depth >= 0, 'FAIL')
    ) AS checks(test_name, metrics, passes, otherwise)
)
SELECT test_name, metric, value, if(passes, 'PASS', otherwise) AS status
FROM verdicts JOIN figures ON list_contains(metrics, metric)
