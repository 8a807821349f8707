WITH touches AS (
    SELECT g.user_id, clicked_at, click_id,
        if(click_id IS NULL, '(none)', coalesce(nullif(utm_campaign, ''), 'unknown')) AS campaign,
        coalesce(pow(0.5, (paid_at - clicked_at::DATE) / 7), 1) AS weight
    FROM gold_accounts g
    LEFT JOIN (SELECT DISTINCT * FROM silver_marketing_clicks) c
        ON c.user_id = g.user_id AND paid_at - clicked_at::DATE BETWEEN 0 AND 30
    WHERE paid_at IS NOT NULL
), placed AS (
    SELECT campaign, count(*) OVER journey AS size, weight / sum(weight) OVER journey AS share,
        row_number() OVER (journey ORDER BY clicked_at, click_id, campaign) AS place
    FROM touches
    WINDOW journey AS (PARTITION BY user_id)
)
SELECT campaign, count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = size) AS last_touch, sum(1 / size) AS even_credit,
    sum(share) AS decay_credit
FROM placed
GROUP BY ALL
