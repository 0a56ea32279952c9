WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
)
SELECT custom_track, count(*) AS rows FROM current_rows WHERE custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified') GROUP BY custom_track
