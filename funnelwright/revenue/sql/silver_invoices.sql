WITH latest AS (
    SELECT invoice_id, subscription_id, billed_on, amount,
        upper(trim(currency, $white_space)) AS currency, lower(trim(status, $white_space)) AS status
    FROM raw_invoices
    WHERE trim(invoice_id, $white_space) <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY invoice_id ORDER BY recorded_at DESC NULLS LAST, entry_id DESC
    )
), owners AS (
    SELECT subscription_id, any_value(user_id) AS user_id
    FROM subscription_terms
    GROUP BY ALL HAVING count(DISTINCT user_id) = 1
)
SELECT invoice_id, subscription_id, user_id, billed_on, amount, currency, status,
    (amount::DECIMAL(24, 2) * if(currency = 'USD', 1, (
        SELECT arg_max(usd_rate, rate_date) FROM currency_rates r
        WHERE r.currency = latest.currency AND rate_date <= billed_on
    )))::DECIMAL(38, 9) AS amount_usd
FROM latest LEFT JOIN owners USING (subscription_id)
