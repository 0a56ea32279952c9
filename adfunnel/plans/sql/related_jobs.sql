WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
), seen AS (
  SELECT DISTINCT uid, job_id FROM current_rows WHERE uid IS NOT NULL AND job_id IS NOT NULL
), audience AS (
  SELECT job_id, count(*) AS visitors FROM seen GROUP BY job_id
), pairs AS (
  SELECT a.job_id, b.job_id AS related_job_id, count(*) AS shared
  FROM seen a JOIN seen b ON a.uid = b.uid AND a.job_id <> b.job_id GROUP BY ALL
), scored AS (
  SELECT p.*, shared / (a.visitors + b.visitors - shared) AS similarity
  FROM pairs p JOIN audience a ON a.job_id = p.job_id JOIN audience b ON b.job_id = p.related_job_id
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY similarity DESC, related_job_id) AS rank, related_job_id, shared, similarity
FROM scored QUALIFY rank <= 10
