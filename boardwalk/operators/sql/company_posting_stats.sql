-- Per company: jobs, scored jobs, their mean score, latest publication.
SELECT company_id,
       count(*) AS job_count,
       count(*) FILTER (WHERE score >= 0) AS scored_count,
       avg(score) FILTER (WHERE score >= 0) AS mean_score,
       max(published_date) AS latest_published
FROM jobs
WHERE company_id IS NOT NULL
GROUP BY company_id
