WITH RECURSIVE links AS (
    SELECT a.user_id AS here, b.user_id AS there
    FROM silver_users a JOIN silver_users b USING (email)
    WHERE email <> ''
    UNION
    SELECT a.user_id, b.user_id
    FROM silver_users a JOIN silver_users b USING (external_id)
    WHERE trim(external_id, $white_space) <> ''
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM silver_users
    WHERE user_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id
), people AS (
    SELECT user_id, min(origin) AS person_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS cluster_size FROM people
