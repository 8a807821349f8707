SELECT *, amount::DOUBLE * if(currency = 'USD', 1, (
    SELECT arg_max(usd_rate, rate_date) FROM currency_rates r
    WHERE r.currency = t.currency AND rate_date <= start_date
)) AS usd
FROM subscription_terms t
