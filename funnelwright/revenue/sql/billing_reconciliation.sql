WITH terms AS (
    SELECT DISTINCT * EXCLUDE (is_anomalous) FROM silver_subscriptions
), items AS (
    SELECT subscription_id, (start_date + to_months(renewal::INT))::DATE AS day, currency,
        round(amount, 2) AS amount, true AS is_due
    FROM terms,
        generate_series(0, date_diff('month', start_date, DATE '2025-01-01')) months(renewal)
    WHERE (day > end_date) IS NOT TRUE
    UNION ALL
    SELECT subscription_id, billed_on, currency, amount, false
    FROM silver_invoices
    WHERE trim(subscription_id, $white_space) <> '' AND status IS DISTINCT FROM 'void'
), sums AS (
    SELECT subscription_id, date_trunc('month', day)::DATE AS month, currency,
        count(*) FILTER (is_due) AS due_count,
        count(*) FILTER (NOT is_due) AS billed_count,
        ifnull(sum(amount) FILTER (is_due), 0) AS due_amount,
        ifnull(sum(amount) FILTER (NOT is_due), 0) AS billed_amount
    FROM items
    WHERE day < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT *, CASE
    WHEN subscription_id NOT IN (SELECT subscription_id FROM terms) THEN 'unknown_subscription'
    WHEN billed_count < due_count THEN 'missing_bill'
    WHEN billed_count > due_count THEN 'surplus_bill'
    ELSE 'wrong_amount'
END AS finding
FROM sums
WHERE billed_count <> due_count OR billed_amount <> due_amount
