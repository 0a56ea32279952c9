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
)
SELECT CASE WHEN grouping(campaign_id) = 1 THEN 'day' WHEN grouping(publisher_id) = 1 THEN 'campaign' ELSE 'publisher' END AS level,
       date AS dates, campaign_id, publisher_id, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(conversions), 0) AS conversions,
       coalesce(sum(qualified), 0) AS qualified, coalesce(sum(unqualified), 0) AS unqualified, coalesce(sum(spend_hour), 0) AS spend,
       coalesce(sum(spend_hour), 0) / nullif(coalesce(sum(clicks), 0), 0) AS cost_per_click,
       coalesce(sum(spend_hour), 0) / nullif(coalesce(sum(conversions), 0), 0) AS cost_per_conversion,
       coalesce(sum(conversions), 0) / nullif(coalesce(sum(clicks), 0), 0) AS conversion_rate
FROM funnel
GROUP BY GROUPING SETS ((date, campaign_id, publisher_id), (date, campaign_id), (date))
