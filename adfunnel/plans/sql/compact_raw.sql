WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
)
SELECT event_date, ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id, id, job_id, md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp, _ingest_seq FROM current_rows
