WITH shaped AS (
    SELECT *, regexp_replace(trim(event_ts, $white_space), '\d', '9', 'g') AS shape
    FROM exported_events
)
SELECT CASE
        WHEN coalesce(shape, '') = '' THEN 'blank'
        WHEN regexp_full_match(event_ts, '\d{13}') THEN 'epoch_millis'
        WHEN regexp_full_match(event_ts, '\d{10}') THEN 'epoch_seconds'
        WHEN regexp_full_match(shape, '99?/99?/9999') THEN 'us_date'
        WHEN regexp_full_match(shape, '9999(-99?){2}[ T]99?(:99?){2}(\.9{1,6})?[+-]99(:99)?')
            THEN 'iso_with_offset'
        WHEN regexp_full_match(shape, '9999(-99?){2}([ T]99?(:99?){2}(\.9{1,6})?(Z| UTC)?)?')
            THEN 'iso_utc'
        ELSE 'other'
    END AS time_format,
    count(*) AS events,
    count(instant) AS readable_events,
    count(*) FILTER (instant > '2010-01-01' AND instant <= '2025-01-01') AS plausible_events,
    1 - plausible_events / events AS lost_share
FROM shaped
GROUP BY time_format
