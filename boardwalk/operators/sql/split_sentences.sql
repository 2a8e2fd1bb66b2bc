-- Numbered sentences of each job's cleaned description (jobs with a description path).
WITH docs AS (
  SELECT j.id AS job_id, t.description
  FROM jobs j
  JOIN (SELECT company_id, platform_job_id, max(description) AS description
        FROM descriptions WHERE description IS NOT NULL GROUP BY company_id, platform_job_id) t
    ON j.company_id = t.company_id AND j.platform_job_id = t.platform_job_id
  WHERE j.description_path IS NOT NULL AND j.description_path <> ''),
clean AS (
  SELECT job_id,
         CASE WHEN description IS NULL OR description = '' THEN ''
              ELSE trim(regexp_replace(regexp_replace(description, '<[^>\n]*>', ' ', 'g'),
                                       '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) END AS text
  FROM docs),
parts AS (
  SELECT job_id, string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS s
  FROM clean WHERE text <> '')
SELECT job_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS sentence_no, unnest(s) AS sentence
FROM parts
