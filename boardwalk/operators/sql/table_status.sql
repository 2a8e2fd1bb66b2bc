-- Row count and status of each required table.
SELECT 'companies' AS table_name, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'OK' ELSE 'Empty' END AS status FROM companies
UNION ALL
SELECT 'jobs', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'Empty' END FROM jobs
UNION ALL
SELECT 'applications', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'Empty' END FROM applications
