WITH compacted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources
                                 ORDER BY updated_at DESC, id DESC) AS rn
    FROM funnel_report
  ) WHERE rn = 1
)
SELECT company_id, dates, count(DISTINCT job_id) AS jobs, sum(clicks) AS clicks, sum(conversion) AS conversion,
       sum(qualified_application) AS qualified_application, sum(disqualified_application) AS disqualified_application,
       sum(spend_hour) AS spend_hour
FROM compacted GROUP BY company_id, dates
