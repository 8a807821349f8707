WITH refreshed AS (
    SELECT * EXCLUDE (edition) FROM gold_editions WHERE edition = 'with_deliveries'
)
SELECT *, 1 AS changed FROM (FROM refreshed EXCEPT ALL FROM gold_user_metrics)
UNION ALL
SELECT *, 0 FROM (FROM refreshed INTERSECT ALL FROM gold_user_metrics)
