WITH accounts AS (
    SELECT exposure_group, cluster_size,
        quickstart_exposed < max(quickstart_exposed) OVER person AS by_flag,
        trial_campaign_exposed < max(trial_campaign_exposed) OVER person AS by_click
    FROM gold_accounts JOIN identity_clusters USING (user_id)
    WINDOW person AS (PARTITION BY person_id)
)
SELECT exposure_group, count(*) AS accounts,
    count(*) FILTER (cluster_size > 1) AS linked_accounts,
    count(*) FILTER (by_flag) AS quickstart_elsewhere,
    count(*) FILTER (by_click) AS campaign_elsewhere,
    avg((by_flag OR by_click)::INT) AS contaminated_share
FROM accounts
GROUP BY ALL
