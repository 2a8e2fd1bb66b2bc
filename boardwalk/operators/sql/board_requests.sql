-- Fetch manifest: each stored company's API request URL.
SELECT id AS company_id, platform, name AS company_code,
       replace(CASE platform
                 WHEN 'Ashby' THEN 'https://api.ashby.example/posting-api/job-board/{c}?includeCompensation=true'
                 WHEN 'Greenhouse' THEN 'https://api.greenhouse.example/v1/boards/{c}/jobs?content=true'
                 WHEN 'Lever' THEN 'https://api.lever.example/v0/postings/{c}'
                 WHEN 'Workable' THEN 'https://api.workable.example/api/accounts/{c}?details=true'
                 WHEN 'Rippling' THEN 'https://api.rippling.example/platform/api/ats/v1/board/{c}/jobs'
               END, '{c}', name) AS url
FROM companies
WHERE platform IN ('Ashby', 'Greenhouse', 'Lever', 'Workable', 'Rippling')
