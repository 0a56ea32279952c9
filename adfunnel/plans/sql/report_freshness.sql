WITH stored AS (
  SELECT CAST(ts AS DATE) AS dates, CAST(hour(ts) AS INTEGER) AS hours, max(stored_at) AS last_stored_at
  FROM tracking_events JOIN tracking_arrivals USING (_ingest_seq) GROUP BY 1, 2
), loaded AS (
  SELECT dates, hours, max(updated_at) AS loaded_at FROM funnel_report GROUP BY dates, hours
)
SELECT dates, hours, last_stored_at, loaded_at, (epoch_us(last_stored_at) - epoch_us(loaded_at)) / 1e6 AS behind_s,
       loaded_at IS NULL OR coalesce(last_stored_at > loaded_at, false) AS stale
FROM stored FULL JOIN loaded USING (dates, hours)
