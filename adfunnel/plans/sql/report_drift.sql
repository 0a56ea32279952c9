WITH current_rows AS (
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
), compacted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources
                                 ORDER BY updated_at DESC, id DESC) AS rn
    FROM funnel_report
  ) WHERE rn = 1
)
SELECT coalesce(s.job_id, f.job_id) AS job_id, coalesce(s.dates, f.dates) AS dates, coalesce(s.hours, f.hours) AS hours, coalesce(s.publisher_id, f.publisher_id) AS publisher_id, coalesce(s.campaign_id, f.campaign_id) AS campaign_id, coalesce(s.group_id, f.group_id) AS group_id, coalesce(s.company_id, f.company_id) AS company_id,
       CASE WHEN s.job_id IS NULL THEN 'missing' WHEN f.job_id IS NULL THEN 'extra' ELSE 'different' END AS status
FROM compacted s FULL OUTER JOIN fresh f ON s.job_id IS NOT DISTINCT FROM f.job_id AND s.dates IS NOT DISTINCT FROM f.dates AND s.hours IS NOT DISTINCT FROM f.hours AND s.publisher_id IS NOT DISTINCT FROM f.publisher_id AND s.campaign_id IS NOT DISTINCT FROM f.campaign_id AND s.group_id IS NOT DISTINCT FROM f.group_id AND s.company_id IS NOT DISTINCT FROM f.company_id
WHERE s.job_id IS NULL OR f.job_id IS NULL OR ((s.bid_set IS NULL) <> (f.bid_set IS NULL) OR abs(s.bid_set - f.bid_set) > 1e-9 * greatest(abs(s.bid_set), abs(f.bid_set))) OR ((s.spend_hour IS NULL) <> (f.spend_hour IS NULL) OR abs(s.spend_hour - f.spend_hour) > 1e-9 * greatest(abs(s.spend_hour), abs(f.spend_hour))) OR (s.clicks IS DISTINCT FROM f.clicks) OR (s.conversion IS DISTINCT FROM f.conversion) OR (s.qualified_application IS DISTINCT FROM f.qualified_application) OR (s.disqualified_application IS DISTINCT FROM f.disqualified_application)
