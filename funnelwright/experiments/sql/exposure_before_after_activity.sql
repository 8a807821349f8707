WITH placed AS (
    SELECT user_id, floor(epoch_us(event_ts - first_exposed_at) / 8.64e10) AS day_offset
    FROM silver_events JOIN silver_quickstart_exposure USING (user_id)
)
SELECT day_offset::INT AS day_offset,
    (SELECT count(first_exposed_at) FROM silver_quickstart_exposure) AS exposed_users,
    count(user_id) AS events, count(DISTINCT user_id) AS active_users,
    count(user_id) / (SELECT nullif(count(first_exposed_at), 0) FROM silver_quickstart_exposure)
        AS events_per_user
FROM range(-7, 7) AS days(day_offset) LEFT JOIN placed USING (day_offset)
GROUP BY days.day_offset
