WITH c AS (
  SELECT coalesce(date_trunc('second', max(updated_at)), TIMESTAMP '1998-01-01 23:59:59') AS cursor FROM funnel_report
)
SELECT cursor, coalesce((SELECT max(ts) FROM tracking_events) > cursor, false) AS has_new_rows FROM c
