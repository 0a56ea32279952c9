WITH objects AS (
  SELECT *, coalesce(json_type(jtxt) = 'OBJECT', false) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jtxt FROM tracking_messages) m
), parsed AS (
  SELECT partition, "offset", "timestamp", is_object,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."bid"') END AS bid,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."campaign_id"') END AS campaign_id,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."custom_track"') END AS custom_track,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."job_id"') END AS job_id,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."ts"') END AS ts
  FROM objects
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                 THEN CASE WHEN regexp_matches(trim(ts), '(Z|[+-][0-9]{2}:[0-9]{2})$')
                           THEN TRY_CAST(TRY_CAST(replace(trim(ts), 'T', ' ') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                           ELSE TRY_CAST(replace(trim(ts), 'T', ' ') AS TIMESTAMP) END END AS ts_parsed
  FROM parsed
), classified AS (
  SELECT *, CAST(ts_parsed AS DATE) AS event_date_parsed,
         CASE WHEN NOT is_object THEN 'bad_payload' WHEN ts_parsed IS NULL THEN 'bad_time'
              WHEN job_id IS NULL THEN 'no_job' END AS reject
  FROM timed
), numbered AS (
  SELECT ts_parsed AS ts, event_date_parsed AS dates, job_id, partition, "offset", "timestamp",
         row_number() OVER (ORDER BY "timestamp", partition, "offset") AS place,
         CASE WHEN custom_track = 'click' THEN coalesce(campaign_id, '0') END AS campaign_id,
         coalesce(CASE WHEN regexp_full_match(bid, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') THEN CAST(TRY_CAST(trim(bid) AS DOUBLE) AS DECIMAL(28, 12)) END, 0) AS cost
  FROM classified WHERE reject IS NULL
), changes AS (
  SELECT campaign_id, dates, place, cost FROM numbered
  UNION ALL
  SELECT lag(campaign_id) OVER w, dates, place, -lag(cost) OVER w FROM numbered WINDOW w AS (PARTITION BY ts, job_id ORDER BY place)
), totals AS (
  SELECT campaign_id, dates, place, sum(sum(cost)) OVER (PARTITION BY campaign_id, dates ORDER BY place) AS spend
  FROM changes WHERE campaign_id IS NOT NULL GROUP BY campaign_id, dates, place
), reached AS (
  SELECT campaign_id, dates, min(place) AS place, arg_min(spend, place) AS spend FROM totals WHERE spend >= 50 GROUP BY campaign_id, dates
)
SELECT r.campaign_id, r.dates, n.partition, n."offset", n."timestamp" AS alerted_at, CAST(r.spend AS DOUBLE) AS spend
FROM reached r JOIN numbered n USING (place)
