WITH RECURSIVE current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
), clicks AS (
  SELECT uid, job_id, ts, _ingest_seq, coalesce(CASE WHEN regexp_full_match(bid, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(bid) AS DOUBLE) END, 0) AS cost,
         row_number() OVER (ORDER BY ts, _ingest_seq) AS place
  FROM current_rows WHERE custom_track = 'click' AND job_id IS NOT NULL
), charged AS (
  SELECT uid, job_id, place, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, job_id ORDER BY place) AS rn FROM clicks WHERE uid IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT uid, job_id, place, ts FROM (
    SELECT n.uid, n.job_id, n.place, n.ts, row_number() OVER (PARTITION BY n.uid, n.job_id ORDER BY n.place) AS rn
    FROM charged c JOIN clicks n ON n.uid = c.uid AND n.job_id = c.job_id AND n.ts >= c.ts + INTERVAL 24 HOUR
  ) WHERE rn = 1
), totals AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, job_id, count(*) AS clicks,
         count(*) FILTER (WHERE uid IS NULL OR place IN (SELECT place FROM charged)) AS charged,
         coalesce(sum(cost) FILTER (WHERE uid IS NULL OR place IN (SELECT place FROM charged)), 0) AS cost
  FROM clicks GROUP BY ALL
), owners AS (
  SELECT DISTINCT job_id, company_id FROM job_table WHERE company_id IS NOT NULL
)
SELECT month, company_id, t.job_id, clicks, charged, cost / count(*) OVER (PARTITION BY month, t.job_id) AS amount
FROM totals t LEFT JOIN owners o ON o.job_id = t.job_id
