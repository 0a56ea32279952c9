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
)
SELECT partition, "offset", ts_parsed AS ts, event_date_parsed AS event_date FROM classified
