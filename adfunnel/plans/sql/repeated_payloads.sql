SELECT partition, "offset", copies, last_timestamp FROM (
  SELECT partition, "offset", count(*) OVER (PARTITION BY value) AS copies, max("timestamp") OVER (PARTITION BY value) AS last_timestamp,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", partition, "offset") AS rn
  FROM tracking_messages WHERE value IS NOT NULL
) WHERE rn = 1 AND copies >= 2
