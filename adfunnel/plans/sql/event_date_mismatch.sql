SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE event_date IS DISTINCT FROM CAST(ts AS DATE)) AS mismatched FROM tracking_events GROUP BY event_date
