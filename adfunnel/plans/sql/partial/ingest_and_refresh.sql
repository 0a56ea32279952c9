-- Open: id.
WITH objects AS (
  SELECT *, coalesce(json_type(jtxt) = 'OBJECT', false) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jtxt FROM tracking_messages) m
), parsed AS (
  SELECT partition, "offset", "timestamp", is_object,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."create_time"') END AS create_time,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."bid"') END AS bid,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."bn"') END AS bn,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."campaign_id"') END AS campaign_id,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."cd"') END AS cd,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."custom_track"') END AS custom_track,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."de"') END AS de,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."dl"') END AS dl,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."dt"') END AS dt,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."ev"') END AS ev,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."group_id"') END AS group_id,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."id"') END AS id,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."job_id"') END AS job_id,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."md"') END AS md,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."publisher_id"') END AS publisher_id,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."rl"') END AS rl,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."sr"') END AS sr,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."ts"') END AS ts,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."tz"') END AS tz,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."ua"') END AS ua,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."uid"') END AS uid,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."utm_campaign"') END AS utm_campaign,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."utm_content"') END AS utm_content,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."utm_medium"') END AS utm_medium,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."utm_source"') END AS utm_source,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."utm_term"') END AS utm_term,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."v"') END AS v,
         CASE WHEN is_object THEN json_extract_string(jtxt, '$."vp"') END AS vp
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
), stored AS (
  SELECT event_date_parsed AS event_date, ts_parsed AS ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id, id, job_id, md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp,
         row_number() OVER (PARTITION BY event_date_parsed, ts_parsed, job_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM classified WHERE reject IS NULL
), existing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
), batch AS (SELECT * EXCLUDE (rn) FROM stored WHERE rn = 1),
merged AS (
  SELECT event_date, ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id, id, job_id, md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp, 1 AS _ingest_seq FROM batch
  UNION ALL
  SELECT event_date, ts, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ev, group_id, id, job_id, md, publisher_id, rl, sr, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp, _ingest_seq FROM existing e
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.event_date = e.event_date AND b.ts = e.ts AND b.job_id = e.job_id)
), current_rows AS (SELECT * FROM merged), touched AS (SELECT DISTINCT CAST(ts AS DATE) AS dates, CAST(hour(ts) AS INTEGER) AS hours FROM batch), rows_in AS (
  SELECT create_time, ts, job_id, custom_track,
         CASE WHEN custom_track = 'click' THEN coalesce(bid, '0') ELSE bid END AS bid,
         coalesce(campaign_id, '0') AS campaign_id, coalesce(group_id, '0') AS group_id,
         coalesce(publisher_id, '0') AS publisher_id,
         CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
  FROM current_rows
  WHERE (CAST(ts AS DATE), CAST(hour(ts) AS INTEGER)) IN (SELECT (dates, hours) FROM touched) AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
), funnel AS (
  SELECT job_id, date, hour, publisher_id, campaign_id, group_id,
         CAST(sum(cost) AS DOUBLE) / nullif(count(cost), 0) AS bid_set,
         CAST(sum(cost) AS DOUBLE) AS spend_hour,
         nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS clicks,
         nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS conversions,
         nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS qualified,
         nullif(count(*) FILTER (WHERE custom_track = 'unqualified'), 0) AS unqualified
  FROM (SELECT *, CASE WHEN custom_track = 'click' AND regexp_full_match(bid, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(bid) AS DOUBLE) END AS cost FROM rows_in) c
  GROUP BY job_id, date, hour, publisher_id, campaign_id, group_id
), enriched AS (
  SELECT f.*, j.company_id
  FROM funnel f
  LEFT JOIN (SELECT DISTINCT job_id, company_id FROM job_table WHERE job_id IS NOT NULL) j ON f.job_id = j.job_id
), fresh AS (
SELECT job_id, date AS dates, hour AS hours, publisher_id, campaign_id, group_id, bid_set, spend_hour,
       clicks, conversions AS conversion, qualified AS qualified_application, unqualified AS disqualified_application,
       company_id, TIMESTAMP '2026-06-20 00:00:00' AS updated_at, 'Cassandra' AS sources
FROM enriched
)
SELECT CAST(NULL AS BIGINT) AS id, job_id, dates, hours, publisher_id, campaign_id, group_id, bid_set, spend_hour, clicks, conversion, qualified_application, disqualified_application, company_id, updated_at, sources FROM fresh
UNION ALL
SELECT CAST(NULL AS BIGINT) AS id, job_id, dates, hours, publisher_id, campaign_id, group_id, bid_set, spend_hour, clicks, conversion, qualified_application, disqualified_application, company_id, updated_at, sources FROM funnel_report WHERE (dates, hours) NOT IN (SELECT (dates, hours) FROM touched)
