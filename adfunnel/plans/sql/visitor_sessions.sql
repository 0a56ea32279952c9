WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
  FROM current_rows WHERE uid IS NOT NULL
  WINDOW w AS (PARTITION BY uid ORDER BY ts, _ingest_seq)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY uid ORDER BY ts, _ingest_seq ROWS UNBOUNDED PRECEDING) AS visit,
         row_number() OVER (PARTITION BY uid ORDER BY ts, _ingest_seq) AS place
  FROM marked
)
SELECT uid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events, count(DISTINCT job_id) AS jobs,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       first(rl ORDER BY place) AS entry_referrer
FROM numbered GROUP BY uid, visit
