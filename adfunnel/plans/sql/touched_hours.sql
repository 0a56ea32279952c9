SELECT CAST(ts AS DATE) AS dates, CAST(hour(ts) AS INTEGER) AS hours, count(*) AS new_rows
FROM tracking_events WHERE _ingest_seq > (SELECT CAST(floor((CAST(min(_ingest_seq) AS HUGEINT) + max(_ingest_seq)) / 2) AS BIGINT) FROM tracking_events)
GROUP BY 1, 2
