-- Applications per platform and normalised status.
SELECT c.platform, lower(trim(a.status)) AS status_norm,
       count(*) AS applications, count(DISTINCT a.job_id) AS jobs
FROM applications a
LEFT JOIN jobs j ON a.job_id = j.id
LEFT JOIN companies c ON j.company_id = c.id
GROUP BY ALL
