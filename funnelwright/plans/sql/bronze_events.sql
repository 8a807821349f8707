SELECT *, TIMESTAMP '2025-01-01' AS ingested_at FROM raw_events
