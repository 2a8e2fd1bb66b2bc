-- Unscored jobs that have a description path.
SELECT id, company_id, platform_job_id, description_path
FROM jobs
WHERE score = -1 AND description_path IS NOT NULL AND description_path <> ''
