-- Per platform: unscored jobs and how many have a readable description.
WITH pending AS (
  SELECT id, company_id, platform_job_id FROM jobs
  WHERE score = -1 AND description_path IS NOT NULL AND description_path <> ''),
texts AS (
  SELECT DISTINCT company_id, platform_job_id FROM descriptions WHERE description IS NOT NULL)
SELECT c.platform, count(*) AS pending,
       count(t.company_id) AS with_text,
       count(*) - count(t.company_id) AS missing_text
FROM pending p
LEFT JOIN companies c ON c.id = p.company_id
LEFT JOIN texts t ON t.company_id = p.company_id AND t.platform_job_id = p.platform_job_id
GROUP BY c.platform
