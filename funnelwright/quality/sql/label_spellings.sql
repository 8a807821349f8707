WITH raw(kind, spelling) AS (
    SELECT 'country', raw_country FROM raw_users
    UNION ALL SELECT 'channel', utm_source FROM raw_users
    UNION ALL SELECT 'campaign', utm_campaign FROM raw_marketing_clicks
    UNION ALL SELECT 'flag', flag_name FROM raw_feature_flags
    UNION ALL SELECT 'event', event_type FROM raw_events
), cleaned AS (
    SELECT kind, spelling, trim(spelling, $white_space) AS bare, CASE kind
        WHEN 'country' THEN coalesce(name, bare)
        WHEN 'channel' THEN bare
        WHEN 'campaign' THEN lower(bare)
        WHEN 'flag' THEN if(spelling IN ('qs_v1', 'quickstart_v1'), 'quickstart', lower(bare))
        ELSE spelling
    END AS label
    FROM raw
    LEFT JOIN country_names ON list_contains(spellings, lower(trim(spelling, $white_space)))
    WHERE bare <> ''
), usual AS (
    SELECT kind, label, first(label) OVER (
        PARTITION BY kind, lower(trim(label, $white_space)) ORDER BY count(*) DESC, label
    ) AS usual_label
    FROM cleaned
    GROUP BY kind, label
)
SELECT kind, spelling, count(*) AS row_count, label, usual_label
FROM cleaned JOIN usual USING (kind, label)
GROUP BY ALL
