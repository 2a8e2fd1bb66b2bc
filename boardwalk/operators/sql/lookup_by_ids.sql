-- Jobs that have received applications.
SELECT * FROM jobs WHERE id IN (SELECT job_id FROM applications WHERE job_id IS NOT NULL)
