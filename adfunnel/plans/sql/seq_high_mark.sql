SELECT max(_ingest_seq) AS max_seq, count(*) AS rows FROM tracking_events
