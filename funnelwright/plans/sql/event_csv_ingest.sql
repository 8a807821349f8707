WITH bodies AS (
    SELECT *, regexp_replace(line, '\r$', '') || ',' AS body FROM raw_event_lines WHERE line_no <> 1
), split AS (
    SELECT *, CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",]*),){5}') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM bodies
)
SELECT line_id, file_name, line_no, if(fields IS NULL, 'malformed', 'loaded') AS status,
    fields[1] AS event_id, fields[2] AS user_id, fields[3] AS event_type, fields[4] AS event_ts,
    fields[5] AS session_id
FROM split
