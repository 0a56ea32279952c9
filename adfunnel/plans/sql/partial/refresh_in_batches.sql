-- Open: id.
WITH touched AS (SELECT DISTINCT CAST(ts AS DATE) AS dates, CAST(hour(ts) AS INTEGER) AS hours FROM tracking_events), current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, ts, job_id ORDER BY _ingest_seq DESC) AS rn
    FROM tracking_events
  ) WHERE rn = 1
), rows_in AS (
  SELECT create_time, ts, job_id, custom_track,
         CASE WHEN custom_track = 'click' THEN coalesce(bid, '0') ELSE bid END AS bid,
         coalesce(campaign_id, '0') AS campaign_id, coalesce(group_id, '0') AS group_id,
         coalesce(publisher_id, '0') AS publisher_id,
         CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
  FROM current_rows
  WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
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
