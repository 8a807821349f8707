WITH cohorts AS (
    SELECT user_id, date_trunc('month', signup_at)::DATE AS signup_month,
        count(*) OVER (PARTITION BY signup_month) AS cohort_users
    FROM first_signups
), due AS (
    SELECT *, start_date + to_months(unnest(
        generate_series(0, date_diff('month', start_date, DATE '2025-01-01'))
    )::INT) AS billed_on
    FROM terms_in_dollars JOIN cohorts USING (user_id)
    WHERE usd IS NOT NULL
), months AS (
    SELECT signup_month,
        greatest(date_diff('month', signup_month, billed_on), 0)::INT AS month_number,
        count(*) AS bills, sum(usd) AS billed_usd, cohort_users
    FROM due
    WHERE billed_on <= DATE '2025-01-01' AND (billed_on > end_date) IS NOT TRUE
    GROUP BY ALL
)
SELECT *, sum(billed_usd) OVER (PARTITION BY signup_month ORDER BY month_number) / cohort_users
    AS cumulative_usd_per_user
FROM months
