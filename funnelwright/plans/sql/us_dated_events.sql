-- The exported events, each with the moment it stands for when US dates are read too.
SELECT *, coalesce(instant, try_strptime(
    regexp_extract(trim(event_ts, $white_space), '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'
)) AS moment
FROM exported_events
WHERE moment > TIMESTAMP '2010-01-01' AND moment <= TIMESTAMP '2025-01-01'
