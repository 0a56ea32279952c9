WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
), clicks AS (
  SELECT *, coalesce(bid, '0') AS price FROM current_rows WHERE custom_track = 'click'
), best AS (
  SELECT v.event_date, v.ts, v.job_id, max(k._ingest_seq) AS _ingest_seq
  FROM current_rows v LEFT JOIN clicks k
    ON k.uid = v.uid AND k.ts = (SELECT max(x.ts) FROM clicks x WHERE x.uid = v.uid AND x.ts <= v.ts)
  WHERE v.custom_track = 'conversion'
  GROUP BY v.event_date, v.ts, v.job_id
), parts AS (
  SELECT true AS has_click, utm_source, utm_medium, utm_campaign, 1 AS clicks, 0 AS conversions,
         CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(price) AS DOUBLE) END AS spend
  FROM clicks
  UNION ALL
  SELECT k._ingest_seq IS NOT NULL, k.utm_source, k.utm_medium, k.utm_campaign, 0, 1, NULL
  FROM best LEFT JOIN clicks k ON k._ingest_seq = best._ingest_seq
)
SELECT has_click, utm_source, utm_medium, utm_campaign, CAST(sum(clicks) AS BIGINT) AS clicks, sum(spend) AS spend,
       CAST(sum(conversions) AS BIGINT) AS conversions
FROM parts GROUP BY has_click, utm_source, utm_medium, utm_campaign
