-- Descriptions with one-line tags removed and white space collapsed.
SELECT platform, company_id, platform_job_id,
       CASE WHEN description IS NULL OR description = '' THEN ''
            ELSE trim(regexp_replace(regexp_replace(description, '<[^>\n]*>', ' ', 'g'),
                                     '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))
       END AS clean_text
FROM descriptions
