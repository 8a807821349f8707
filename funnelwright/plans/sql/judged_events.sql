-- Exported and delivered events, each with its instant and the first fault that rules it out.
WITH arrived AS (
    SELECT event_id, user_id, event_type, event_ts, session_id, NULL::TIMESTAMP AS delivered_at
    FROM raw_events
    UNION ALL
    SELECT event_id, user_id, event_type, event_ts, session_id, delivered_at
    FROM raw_event_deliveries
), split AS (
    SELECT *, regexp_extract(
        trim(event_ts, $white_space),
        '^(\d{4}-\d\d?-\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)(?:\.(\d{1,6}))?'
            || '(?:Z| UTC|([+-])(\d\d)(?::(\d\d))?)?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
    ) AS part
    FROM arrived
), timed AS (
    SELECT * EXCLUDE (part), CASE
        WHEN regexp_full_match(event_ts, '\d{13}') THEN epoch_ms(TRY_CAST(event_ts AS BIGINT))
        ELSE try_strptime(part.day, '%Y-%m-%d')
            + to_hours(('0' || part.h)::INT)
            + to_minutes(('0' || part.m)::INT)
            + to_microseconds((part.s || rpad(part.fraction, 6, '0'))::BIGINT)
            - to_minutes(
                if(part.sign = '-', -1, 1)
                * (('0' || part.zone_h)::INT * 60 + ('0' || part.zone_m)::INT)
            )
    END AS instant
    FROM split
)
SELECT *, CASE
    WHEN coalesce(trim(event_id, $white_space), '') = '' THEN 'missing_event_id'
    WHEN coalesce(trim(user_id, $white_space), '') = '' THEN 'missing_user_id'
    WHEN instant IS NULL THEN 'unreadable_time'
    WHEN instant <= TIMESTAMP '2010-01-01' THEN 'too_old'
    WHEN instant > TIMESTAMP '2025-01-01' THEN 'in_future'
END AS fault
FROM timed
