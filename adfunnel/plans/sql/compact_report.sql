WITH compacted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources
                                 ORDER BY updated_at DESC, id DESC) AS rn
    FROM funnel_report
  ) WHERE rn = 1
)
SELECT * FROM compacted
