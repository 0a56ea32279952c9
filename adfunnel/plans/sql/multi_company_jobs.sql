SELECT job_id, count(DISTINCT company_id) AS companies,
       list_sort(list(DISTINCT company_id) FILTER (WHERE company_id IS NOT NULL)) AS company_ids, count(*) AS rows
FROM job_table WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(DISTINCT company_id) >= 2
