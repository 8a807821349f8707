WITH closed AS (
    SELECT DISTINCT trim(user_id, $white_space) AS account
    FROM raw_users
    WHERE lower(trim(lifecycle_stage, $white_space)) = 'closed' AND account <> ''
), erased AS (
    SELECT table_name, account
    FROM layer_user_ids JOIN closed ON account = trim(user_id, $white_space)
)
SELECT table_name, count(account) AS rows_erased, row_count - count(account) AS rows_left,
    count(DISTINCT account) AS accounts_erased
FROM full_refresh LEFT JOIN erased USING (table_name)
GROUP BY table_name, row_count
