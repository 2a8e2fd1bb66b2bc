-- Jobs without later copies of a repeated (company_id, platform_job_id).
SELECT * FROM jobs WHERE id NOT IN (
  SELECT id FROM (
    SELECT id, row_number() OVER (PARTITION BY company_id, platform_job_id
                                  ORDER BY published_date NULLS LAST, id) AS rn
    FROM jobs WHERE company_id IS NOT NULL AND platform_job_id IS NOT NULL)
  WHERE rn > 1)
