WITH gone AS (
  SELECT uid FROM tracking_events WHERE uid IS NOT NULL GROUP BY uid
  HAVING max(ts) < (SELECT max(ts) FROM tracking_events) - INTERVAL 168 HOUR
)
SELECT event_date, ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id,
       CASE WHEN gone.uid IS NULL THEN e.id END AS id, job_id, md, publisher_id, rl, sr, tz,
       CASE WHEN gone.uid IS NULL THEN e.ua END AS ua, CASE WHEN gone.uid IS NULL THEN e.uid END AS uid,
       utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp, _ingest_seq
FROM tracking_events e LEFT JOIN gone ON gone.uid = e.uid
