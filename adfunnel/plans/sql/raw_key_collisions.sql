WITH versions AS (
  SELECT event_date, ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id, id, job_id, md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp, count(*) AS n, min(_ingest_seq) AS lo, max(_ingest_seq) AS hi
  FROM tracking_events GROUP BY event_date, ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id, id, job_id, md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp
)
SELECT event_date, ts, job_id, count(*) AS versions, sum(n) AS rows, min(lo) AS first_seq, max(hi) AS last_seq
FROM versions GROUP BY event_date, ts, job_id HAVING count(*) >= 2
