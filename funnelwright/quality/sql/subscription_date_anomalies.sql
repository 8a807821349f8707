SELECT subscription_id, user_id, invoice_id, start_date, end_date,
    is_anomalous AS starts_before_signup,
    ((end_date < start_date) IS TRUE)::INT AS ends_before_start
FROM silver_subscriptions
WHERE is_anomalous = 1 OR end_date < start_date
