WITH stored AS (
  SELECT DISTINCT event_date, ts, job_id, _ingest_seq, stored_at, custom_track, bid,
         coalesce(publisher_id, '0') AS publisher_id, coalesce(campaign_id, '0') AS campaign_id, coalesce(group_id, '0') AS group_id
  FROM tracking_events JOIN tracking_arrivals USING (_ingest_seq)
), held AS (
  -- A row is current from its storage until a row with a larger sequence number is stored.
  SELECT a.*, (SELECT min(b.stored_at) FROM stored b WHERE b.event_date = a.event_date AND b.ts = a.ts AND b.job_id = a.job_id
               AND b._ingest_seq > a._ingest_seq) AS ended_at
  FROM stored a
), counted AS (
  SELECT *, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
         CASE WHEN custom_track = 'click' THEN CASE WHEN bid IS NULL THEN 0 WHEN regexp_full_match(bid, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
              THEN CAST(TRY_CAST(trim(bid) AS DOUBLE) AS DECIMAL(28, 12)) END END AS cost
  FROM held
  WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND (ended_at IS NULL OR ended_at > stored_at)
), times AS (
  SELECT job_id, date, hour, publisher_id, campaign_id, group_id, stored_at AS since FROM counted
  UNION
  SELECT job_id, date, hour, publisher_id, campaign_id, group_id, ended_at FROM counted WHERE ended_at IS NOT NULL
), states AS (
  SELECT t.*, CAST(sum(cost) AS DOUBLE) / nullif(count(cost), 0) AS bid_set, CAST(sum(cost) AS DOUBLE) AS spend_hour,
         nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS clicks,
         nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS conversions,
         nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS qualified,
         nullif(count(*) FILTER (WHERE custom_track = 'unqualified'), 0) AS unqualified
  FROM times t LEFT JOIN counted c ON (c.job_id, c.date, c.hour, c.publisher_id, c.campaign_id, c.group_id)
       = (t.job_id, t.date, t.hour, t.publisher_id, t.campaign_id, t.group_id)
       AND c.stored_at <= t.since AND (c.ended_at IS NULL OR c.ended_at > t.since)
  GROUP BY t.job_id, t.date, t.hour, t.publisher_id, t.campaign_id, t.group_id, t.since
), marked AS (
  SELECT *, row(bid_set, spend_hour, clicks, conversions, qualified, unqualified) AS figures,
         lag(figures) OVER (PARTITION BY job_id, date, hour, publisher_id, campaign_id, group_id ORDER BY since) AS before
  FROM states
), periods AS (
  SELECT *, lead(since) OVER (PARTITION BY job_id, date, hour, publisher_id, campaign_id, group_id ORDER BY since) AS valid_to
  FROM marked WHERE before IS NULL OR figures IS DISTINCT FROM before
)
SELECT job_id, date, hour, publisher_id, campaign_id, group_id, since AS valid_from, valid_to,
       bid_set, spend_hour, clicks, conversions, qualified, unqualified
FROM periods WHERE coalesce(clicks, conversions, qualified, unqualified) IS NOT NULL
