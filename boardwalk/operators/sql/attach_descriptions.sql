-- Unscored jobs paired with the greatest stored text of their key.
WITH pending AS (
  SELECT id, company_id, platform_job_id FROM jobs
  WHERE score = -1 AND description_path IS NOT NULL AND description_path <> ''),
texts AS (
  SELECT company_id, platform_job_id, max(description) AS description
  FROM descriptions WHERE description IS NOT NULL GROUP BY company_id, platform_job_id)
SELECT p.id, p.company_id, p.platform_job_id, t.description
FROM pending p JOIN texts t ON p.company_id = t.company_id AND p.platform_job_id = t.platform_job_id
