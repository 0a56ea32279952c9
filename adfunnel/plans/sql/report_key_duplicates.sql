SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources,
       count(*) AS copies, min(updated_at) AS first_loaded, max(updated_at) AS last_loaded
FROM funnel_report GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, sources HAVING count(*) >= 2
