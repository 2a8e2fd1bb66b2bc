-- Each application with its job's title, company and url.
SELECT a.id AS application_id, a.job_id, a.status, a.applied_date, j.title, j.company_id, j.url
FROM applications a LEFT JOIN jobs j ON a.job_id = j.id
