WITH stored AS (
  SELECT ts, stored_at, date_trunc('hour', ts) AS h,
         make_timestamp(CAST(ceil(epoch_us(stored_at) / 300000000.0) AS BIGINT) * 300000000) AS run_at,
         epoch_us(stored_at) - epoch_us(ts) > 300000000 AS late
  FROM tracking_events JOIN tracking_arrivals USING (_ingest_seq)
), per_hour AS (
  SELECT run_at, h, count(*) AS n, bool_and(late) AS forced FROM stored GROUP BY run_at, h
), measured AS (
  SELECT p.*, (SELECT count(*) FROM stored s WHERE s.h = p.h AND s.run_at <= p.run_at) AS had FROM per_hour p
)
SELECT run_at, CAST(sum(n) AS BIGINT) AS new_rows, count(*) AS touched_hours, count(*) FILTER (WHERE forced) AS forced_hours,
       CAST(coalesce(sum(had) FILTER (WHERE forced), 0) AS BIGINT) AS forced_rows_read
FROM measured GROUP BY run_at
