SELECT subscription_id,
    user_id,
    lower(trim(plan, $white_space)) AS plan,
    TRY_CAST(trim(amount, $white_space) AS DECIMAL(38, 9)) AS amount,
    upper(trim(currency, $white_space)) AS currency,
    start_date,
    try_strptime(
        regexp_extract(trim(end_date, $white_space), '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'
    )::DATE AS end_date,
    invoice_id,
    ((start_date < signup_date) IS TRUE)::INT AS is_anomalous
FROM raw_subscriptions
LEFT JOIN silver_users USING (user_id)
WHERE trim(subscription_id, $white_space) <> ''
