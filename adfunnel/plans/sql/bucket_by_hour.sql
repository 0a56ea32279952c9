WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
), rows_in AS (
  SELECT create_time, ts, job_id, custom_track,
         CASE WHEN custom_track = 'click' THEN coalesce(bid, '0') ELSE bid END AS bid,
         coalesce(campaign_id, '0') AS campaign_id, coalesce(group_id, '0') AS group_id,
         coalesce(publisher_id, '0') AS publisher_id,
         CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
  FROM current_rows
  WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
SELECT create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id, date, hour FROM rows_in
