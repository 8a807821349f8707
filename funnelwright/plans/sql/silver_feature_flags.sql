SELECT * REPLACE (
    if(flag_name IN ('qs_v1', 'quickstart_v1'), 'quickstart', lower(trim(flag_name, $white_space)))
        AS flag_name
)
FROM raw_feature_flags
WHERE trim(user_id, $white_space) <> ''
