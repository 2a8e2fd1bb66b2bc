-- Each company with its job count and ascending job ids.
SELECT c.id AS company_id, c.name, c.platform,
       count(j.id) AS job_count,
       coalesce(list(j.id ORDER BY j.id) FILTER (WHERE j.id IS NOT NULL), []::BIGINT[]) AS job_ids
FROM companies c LEFT JOIN jobs j ON j.company_id = c.id
GROUP BY c.id, c.name, c.platform
